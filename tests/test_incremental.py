"""Upserts and streams: idempotent merges, restarts that neither lose nor double count."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from tests.compare import diff_rows
from tests.fixture_tables import LOADED, ORDER_HEADERS, ORDER_ITEMS, raw_tables
from tillroll import jobs
from tillroll.operators import merge
from tillroll.operators.conform import conform
from tillroll.plans import regions, revenue
from tillroll.session import latest_output
from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.sources import sinks
from tillroll.streaming import reports
from tillroll.streaming.quarantine import start_line_quarantine
from tillroll.streaming.sources import read_stream
from tillroll.streaming.upsert import start_order_upsert


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land(spark, folder, name, batch_rows):
    spark.createDataFrame(batch_rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, name))


def test_merge_is_idempotent_and_never_goes_back_in_time(spark, tmp_path):
    target = str(tmp_path / "orders")
    headers = spark.createDataFrame(ORDER_HEADERS, RAW_SCHEMAS["order_headers"])
    merge.upsert(spark, target, headers)
    older = dt.datetime(2020, 1, 1)
    newer = dt.datetime(2026, 1, 1)
    batch = spark.createDataFrame(
        [(1, 1, "2024-01-15", None, "Returned", older), (2, 2, "2024-01-31", "2024-02-03", "Returned", newer),
         (10, 5, "2025-02-01", None, "Pending", newer)],
        RAW_SCHEMAS["order_headers"],
    )
    changes = {r.order_id: r.action for r in merge.upsert(spark, target, batch).collect()}
    assert changes[1] == "updated" and changes[2] == "updated" and changes[10] == "inserted"
    first = rows(merge.read_table(spark, target))
    status = {r[0]: r[4] for r in first}
    assert status[1] == "Completed" and status[2] == "Returned" and status[3] == "Cancelled" and status[10] == "Pending"
    merge.upsert(spark, target, batch)
    assert rows(merge.read_table(spark, target)) == first
    assert len(first) == 8


def test_streaming_monthly_revenue_survives_restart(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    t = conform(raw_tables(spark))
    land(spark, landing, "order_items", ORDER_ITEMS[:4])

    def run(now=t):
        lines = read_stream(spark, landing, "order_items", max_files_per_trigger=1)
        reports.start_order_totals(lines, out, ck).awaitTermination()
        return reports.monthly_revenue(reports.order_totals(spark, out), now)

    partial = run()
    assert rows(partial) == [("2024-01", 380.0, 2, 126.67)]
    # the second file repeats item 3 (a re-delivered copy) and brings the rest
    land(spark, landing, "order_items", ORDER_ITEMS[3:] + [(3, 2, 1, 2, 0.05, 190.00, LOADED)])
    final = run()
    assert diff_rows(final.collect(), revenue.monthly_revenue(t).collect()) == []
    # headers that land after their lines count without any new line
    early = replace(t, orders=t.orders.where("order_id > 2"))
    assert diff_rows(run(early).collect(), revenue.monthly_revenue(early).collect()) == []
    assert diff_rows(run().collect(), revenue.monthly_revenue(t).collect()) == []


def test_streaming_region_revenue_matches_batch(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    t = conform(raw_tables(spark))
    land(spark, landing, "order_items", ORDER_ITEMS[:3])
    land(spark, landing, "order_items", ORDER_ITEMS[2:])
    reports.start_order_totals(read_stream(spark, landing, "order_items", max_files_per_trigger=1), out, ck).awaitTermination()
    report = reports.regional_sales(reports.order_totals(spark, out), t)
    assert diff_rows(report.collect(), regions.regional_sales(t).collect()) == []


def test_no_line_ever_streamed(spark, tmp_path):
    assert reports.order_totals(spark, str(tmp_path / "none")).collect() == []


def test_csv_keeps_outer_blanks_quotes_and_line_breaks(spark, tmp_path):
    written = [("Technology", "1"), ("Technology ", "2"), (' a "b", c', "3"), ("two\nlines", "4")]
    sinks.write_csv(spark.createDataFrame(written, "name string, n string"), str(tmp_path / "csv"))
    assert rows(sinks.read_csv(spark, str(tmp_path / "csv"))) == sorted(written)


def test_upsert_into_an_empty_table(spark, tmp_path):
    headers = spark.createDataFrame(ORDER_HEADERS, RAW_SCHEMAS["order_headers"])
    merge.upsert(spark, str(tmp_path / "orders"), headers.limit(0))
    assert {r.action for r in merge.upsert(spark, str(tmp_path / "orders"), headers).collect()} == {"inserted"}


def test_streaming_upsert_restart_keeps_latest(spark, tmp_path):
    landing, target, ck = str(tmp_path / "landing"), str(tmp_path / "orders"), str(tmp_path / "ck")
    later_first = [r for r in ORDER_HEADERS if r[4] == "Cancelled"]
    rest = [r for r in ORDER_HEADERS if r[4] != "Cancelled"]
    land(spark, landing, "order_headers", later_first)
    start_order_upsert(spark, read_stream(spark, landing, "order_headers"), target, ck).awaitTermination()
    land(spark, landing, "order_headers", rest)
    start_order_upsert(spark, read_stream(spark, landing, "order_headers"), target, ck).awaitTermination()
    status = {r.order_id: r.status for r in merge.read_table(spark, target).collect()}
    assert len(status) == 7 and status[3] == "Cancelled"


def test_streaming_quarantine_counts_each_line_once(spark, tmp_path):
    landing, target, ck = str(tmp_path / "landing"), str(tmp_path / "q"), str(tmp_path / "ck")
    raw = raw_tables(spark)
    land(spark, landing, "order_items", ORDER_ITEMS[:5])
    land(spark, landing, "order_items", ORDER_ITEMS[4:] + [(9, 1, None, 0, 0.0, None, LOADED)])
    for _ in range(2):
        start_line_quarantine(read_stream(spark, landing, "order_items", max_files_per_trigger=1), raw.products, target,
                              ck).awaitTermination()
    clean = spark.read.parquet(os.path.join(target, "clean"))
    assert clean.count() == clean.select("item_id").distinct().count() == 6
    bad = rows(spark.read.parquet(os.path.join(target, "quarantine")).select("item_id", "reason"))
    assert bad == [(7, "bad_discount"), (9, "bad_quantity"), (9, "missing_product"), (9, "missing_revenue")]


def land_shop(spark, folder, items):
    for name, table in raw_tables(spark).items():
        if name != "order_items":
            table.write.parquet(os.path.join(folder, name))
    land(spark, folder, "order_items", items)


def test_a_second_stream_run_reads_only_new_files(spark, tmp_path):
    shop = str(tmp_path / "shop")
    land_shop(spark, shop, ORDER_ITEMS[:4])
    assert diff_rows(jobs.streaming_monthly_revenue(spark, shop).collect(), jobs.monthly_revenue(spark, shop).collect()) == []
    first = next((tmp_path / "shop" / "order_items").glob("*.parquet"))
    land(spark, shop, "order_items", ORDER_ITEMS[4:])
    # A table's schema comes from the file whose name sorts first: make that the new one.
    new = next(f for f in first.parent.glob("*.parquet") if f != first)
    new.rename(new.with_name(f"a-{new.name}"))
    whole = jobs.monthly_revenue(spark, shop).collect()
    # An unreadable file fails the run if it is read again.
    first.write_bytes(b"made up: no Parquet file")
    assert diff_rows(jobs.streaming_monthly_revenue(spark, shop).collect(), whole) == []


def test_the_newest_run_of_a_writing_job_is_found(spark, tmp_path):
    shop = str(tmp_path / "shop")
    land_shop(spark, shop, ORDER_ITEMS[:4])
    jobs.refresh_tables(spark, shop).collect()
    earlier = latest_output(spark, "tables", "order_items")
    land(spark, shop, "order_items", ORDER_ITEMS[4:])
    counts = {r.table_name: r.row_count for r in jobs.refresh_tables(spark, shop).collect()}
    newest = latest_output(spark, "tables", "order_items")
    assert newest != earlier and spark.read.parquet(newest).count() == counts["order_items"] == len({r[0] for r in ORDER_ITEMS})
    assert latest_output(spark, "tables", "nothing") is None
