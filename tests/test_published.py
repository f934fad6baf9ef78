"""Published tables: versions, reruns, ranges, and the wide sales table that follows its inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import diff_rows
from tests.fixture_tables import CUSTOMERS, LATER, ORDER_HEADERS, ORDER_ITEMS, raw_tables
from tillroll import jobs
from tillroll.operators import merge
from tillroll.operators.conform import conform
from tillroll.plans import mart, pipeline
from tillroll.session import published_dir
from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.sources.sinks import read_csv
from tillroll.sources.table_log import ConcurrentWrite, TableLog
from tillroll.streaming.mart import SalesMart


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def land(spark, folder, name, new_rows):
    spark.createDataFrame(new_rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


@pytest.fixture()
def shop(spark, tmp_path):
    folder = str(tmp_path / "shop")
    for name, table in raw_tables(spark).items():
        table.coalesce(1).write.parquet(os.path.join(folder, name))
    spark.conf.set("spark.tillroll.outputDir", str(tmp_path / "out"))
    yield folder
    spark.conf.unset("spark.tillroll.outputDir")


def test_reports_are_published_and_replaced(spark, shop):
    names = ["top_products", "monthly_revenue", "top_products"]
    counts = {r.report_name: r.row_count for r in jobs.publish_reports(spark, shop, names).collect()}
    log = TableLog(spark, published_dir(spark, "monthly_revenue"))
    first = log.newest()
    assert set(counts) == {"top_products", "monthly_revenue"}
    assert diff_rows(log.read().collect(), jobs.monthly_revenue(spark, shop).collect()) == []
    assert TableLog(spark, published_dir(spark, "regional_sales")).newest() is None

    land(spark, shop, "order_items", [(99, 6, 1, 1, 0.0, 100.0, LATER)])
    jobs.publish_reports(spark, shop, ["monthly_revenue"])
    assert log.newest().number == 2
    assert diff_rows(log.read().collect(), jobs.monthly_revenue(spark, shop).collect()) == []
    # Whoever still reads the earlier version finds it complete.
    assert log.read(first).count() == counts["monthly_revenue"]


def test_an_unknown_report_fails_before_anything_is_written(spark, shop, tmp_path):
    with pytest.raises(ValueError, match="no_such_report"):
        jobs.publish_reports(spark, shop, ["monthly_revenue", "no_such_report"])
    assert not (tmp_path / "out").exists()


def test_every_report_can_be_published(spark, shop):
    counts = {r.report_name: r.row_count for r in jobs.publish_reports(spark, shop).collect()}
    built = pipeline.run_reports(conform(raw_tables(spark)), pipeline.report_builders())
    assert counts == {name: report.count() for name, report in built.items()}
    assert len(counts) == 43


def test_csvs_and_tables_have_a_fixed_place(spark, shop):
    for _ in range(2):
        jobs.daily_reporting_run(spark, shop).collect()
    log = TableLog(spark, published_dir(spark, "csv/top_products"))
    assert log.newest().number == 2
    assert read_csv(spark, log.paths(log.newest())[0]).count() == jobs.top_products(spark, shop).count()
    assert TableLog(spark, published_dir(spark, "tables/order_items")).read().count() == len({r[0] for r in ORDER_ITEMS})


def test_two_writers_never_share_a_version(spark, tmp_path):
    log = TableLog(spark, str(tmp_path / "t"))
    first = log.add(None, spark.range(1).schema, {})
    log.add(first, spark.range(1).schema, {})
    with pytest.raises(ConcurrentWrite):
        log.add(first, spark.range(1).schema, {})
    assert log.newest().number == 2 and log.read().count() == 0
    assert log.write(spark.range(5)).count() == 5 and log.newest().number == 3


def test_an_upsert_rewrites_only_the_ranges_it_touches(spark, tmp_path):
    target = str(tmp_path / "orders")
    orders = [(i, 1, "2024-01-15", None, "Pending", LATER) for i in range(1, 101)]
    merge.upsert(spark, target, spark.createDataFrame(orders, RAW_SCHEMAS["order_headers"]), rows_in_range=10)
    before = TableLog(spark, target).newest()
    batch = [(100, 1, "2024-01-15", None, "Returned", LATER + dt.timedelta(1)), (101, 1, "2024-01-16", None, "Pending", LATER), (None, 1, None, None, "Pending", LATER)]
    merge.upsert(spark, target, spark.createDataFrame(batch, RAW_SCHEMAS["order_headers"]))
    after = TableLog(spark, target).newest()
    changed = {name for name, part in after.parts.items() if before.parts.get(name) != part}
    assert len(before.parts) >= 10 and len(changed) <= 3 and set(before.parts) <= set(after.parts)
    stored = merge.read_table(spark, target)
    assert stored.count() == 102 and stored.where("status = 'Returned'").count() == 1


def test_the_sales_mart_follows_all_of_its_inputs(spark, shop, tmp_path):
    def refreshed():
        SalesMart(spark, shop, str(tmp_path / "mart"), "shop", lines_in_range=2).bring_up_to_date(str(tmp_path / "checkpoint"))
        log = TableLog(spark, str(tmp_path / "mart"))
        assert rows(log.read()) == rows(mart.sales_mart(conform(jobs.raw(spark, shop))))
        return log.newest()

    first = refreshed()
    assert len(first.parts) > 2
    assert refreshed().number == first.number
    # A line of an order that is known, one of an order that lands later, and a copy.
    land(spark, shop, "order_items", [(20, 7, 1, 1, 0.0, 100.0, LATER), (21, 8, 4, 1, 0.0, 5.0, LATER), ORDER_ITEMS[0]])
    second = refreshed()
    assert any(second.parts[name] == part for name, part in first.parts.items())
    land(spark, shop, "order_headers", [(8, 5, "2025-02-30", None, None, LATER), (1, 1, "2024-01-15", "2024-01-17", "Returned", LATER)])
    third = refreshed()
    # Customer 5 gets another name; only ranges with an order of theirs are built anew.
    spark.createDataFrame([(c[0], "C5 renamed", *c[2:]) if c[0] == 5 else c for c in CUSTOMERS], RAW_SCHEMAS["customers"]).write.mode("overwrite").parquet(f"{shop}/customers")
    fourth = refreshed()
    assert [name for name in third.parts if third.parts[name] != fourth.parts[name]] == ["4"] or sum(third.parts[n] != fourth.parts[n] for n in third.parts) == 1


def test_the_sales_mart_job_switches_between_shops(spark, shop, tmp_path):
    other = str(tmp_path / "other")
    for name, table in raw_tables(spark, order_headers=ORDER_HEADERS[:2], order_items=ORDER_ITEMS[:1]).items():
        table.write.parquet(os.path.join(other, name))
    for folder in (shop, other, shop, other):
        assert rows(jobs.sales_mart(spark, folder)) == rows(mart.sales_mart(conform(jobs.raw(spark, folder))))


def test_reports_of_a_bundle_share_the_joins_of_orders_and_lines(spark, tmp_path):
    t = conform(raw_tables(spark))
    together = pipeline.run_reports(pipeline.shared_facts(spark, t, str(tmp_path / "facts")), pipeline.report_builders())
    joined = ("monthly_revenue", "regional_sales", "monthly_revenue_by_category", "region_product_rank", "discount_band_by_month", "cohort_retention")
    for name, alone in pipeline.run_reports(t, joined).items():
        assert not any("/facts/order_items/" in file for file in together[name].inputFiles()), name
        assert diff_rows(together[name].collect(), alone.collect()) == [], name
