"""Edge cases: rounding, bands, bad dates, absent columns, constraints, empty input, I/O."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tests.fixture_tables import LATER, LOADED, ORDER_HEADERS, ORDER_ITEMS, PRODUCTS, REGIONS, raw_tables
from tillroll import jobs
from tillroll.functions.labels import shorten
from tillroll.functions.money import rounded_ratio
from tillroll.operators.conform import conform, conform_order_lines, conform_orders
from tillroll.plans import kpis, products, quality, revenue
from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.sources.sinks import read_csv, write_csv
from tillroll.sources.tables import SchemaMismatch, read_strictly, read_table


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_priced_revenue_rounds_half_away_from_zero(spark):
    raw = raw_tables(
        spark,
        products=[(1, "Mouse", "Technology", "Accessories", 29.99)],
        order_items=[(1, 1, 1, 10, 0.05, 284.91, LOADED), (2, 1, 1, -1, 0.05, 0.0, LOADED),
                     (3, 1, 1, 1, None, 29.99, LOADED), (4, 1, 99, 1, 0.0, 5.0, LOADED)],
    )
    priced = {r.item_id: r.priced_revenue for r in products.price_order_lines(raw.order_items, raw.products).collect()}
    assert priced == {1: Decimal("284.91"), 2: Decimal("-28.49"), 3: Decimal("29.99"), 4: None}
    mismatch = rows(products.revenue_mismatch_lines(raw.order_items, raw.products))
    assert mismatch == [(2, 1, Decimal("0.00"), Decimal("-28.49"), Decimal("28.49"))]


@settings(max_examples=60, deadline=None)
@given(st.integers(-10**15, 10**15), st.integers(-10**6, 10**6).filter(lambda d: d != 0), st.integers(0, 3))
def test_rounded_ratio_is_exact(spark, n, d, places):
    got = spark.range(1).select(rounded_ratio(F.lit(n).cast("decimal(38,0)"), F.lit(d), places).alias("r")).first().r
    exact = Fraction(n, d) * 10**places
    magnitude = (abs(exact) * 2 + 1) // 2
    want = Decimal(int(magnitude) * (1 if exact >= 0 else -1)).scaleb(-places)
    assert got == want


def test_rounded_ratio_zero_denominator_is_null(spark):
    assert spark.range(1).select(rounded_ratio(F.lit(5), F.lit(0), 2).alias("r")).first().r is None


def test_negative_discount_and_zero_quantity(spark):
    items = [(1, 1, 1, 0, -0.05, 10.0, LOADED), (2, 1, 1, 2, -0.05, 10.0, LOADED)]
    t = conform(raw_tables(spark, order_items=items))
    assert rows(products.discount_impact(t)) == [("1–10%", 2, 20.0, 5.0)]


def test_invalid_order_date_is_its_own_first_group(spark):
    headers = list(ORDER_HEADERS) + [(8, 1, "junk", None, "Pending", LOADED), (9, 1, "2025-02-30", None, None, LOADED)]
    items = list(ORDER_ITEMS) + [(8, 8, 1, 1, 0.0, 5.0, LOADED), (9, 9, 1, 1, 0.0, 7.0, LOADED)]
    t = conform(raw_tables(spark, order_headers=headers, order_items=items))
    first = rows(revenue.monthly_revenue(t))[0]
    assert first == (None, 12.0, 2, 6.0)
    quarters = rows(revenue.quarterly_revenue(t))
    assert quarters[0] == (None, "Q4", 12.0, 2)


def test_absent_status_and_discount_columns_get_defaults(spark):
    raw = raw_tables(spark)
    orders = conform_orders(raw.order_headers.drop("status"))
    assert {r.status for r in orders.collect()} == {"Completed"}
    lines = conform_order_lines(raw.order_items.drop("discount"))
    assert {r.discount for r in lines.collect()} == {Decimal("0.0000")}
    kept = conform_order_lines(raw.order_items)
    assert {r.discount for r in kept.where("item_id = 7").collect()} == {None}


def test_jobs_run_without_optional_columns(spark, tmp_path):
    for name, table in raw_tables(spark).items():
        table.drop("status", "discount").write.parquet(str(tmp_path / name))
    folder = str(tmp_path)
    assert {r.discount for r in jobs.price_order_lines(spark, folder).collect()} == {0.0}
    assert {r.status for r in read_table(spark, folder, "order_headers").collect()} == {"Completed"}
    for job in (jobs.quarantine_orders, jobs.quarantine_order_lines, jobs.order_status_changes, jobs.orders_as_of_month_end):
        assert job(spark, folder).collect() is not None


def test_discount_out_of_range_fails(spark):
    raw = raw_tables(spark, order_items=[(1, 1, 1, 1, 1e9, 5.0, LOADED)])
    with pytest.raises(ArithmeticException):
        products.price_order_lines(raw.order_items, raw.products).collect()


def test_constraint_violations_on_fixture(spark):
    result = {(r.table_name, r.column_name, r.rule): r.violations
              for r in quality.constraint_violations(raw_tables(spark)).collect()}
    assert len(result) == 19
    assert result[("order_headers", "order_id", "primary_key")] == 2
    assert result[("order_items", "item_id", "primary_key")] == 1
    assert sum(result.values()) == 3


def test_constraint_violations_find_each_fault(spark):
    raw = raw_tables(
        spark,
        regions=list(REGIONS) + [(4, None)],
        order_items=list(ORDER_ITEMS) + [(8, 1, 99, 1, 0.0, 1.0, LOADED), (9, 1, None, 1, 0.0, 1.0, LOADED)],
    )
    result = {(r.table_name, r.column_name, r.rule): r.violations for r in quality.constraint_violations(raw).collect()}
    assert result[("regions", "region_name", "not_null")] == 1
    assert result[("order_items", "product_id", "foreign_key")] == 1


def test_empty_tables(spark):
    t = conform(raw_tables(spark, order_headers=[], order_items=[]))
    assert revenue.monthly_revenue(t).count() == 0
    assert rows(kpis.kpi_summary(t)) == [(0.0, 0, None, None, None)]


def test_quarantine_reasons(spark):
    headers = list(ORDER_HEADERS) + [(8, None, "2024-05-01", "2024-04-01", None, LOADED),
                                     (9, 42, "N/A", "bad", "Pending", LOADED)]
    raw = raw_tables(spark, order_headers=headers)
    checked = quality.order_checks(raw.order_headers, raw.customers)
    _, bad = quality.split_checked(checked, "order_id")
    assert sorted(rows(bad)) == [
        (8, "missing_customer"), (8, "missing_status"), (8, "ship_before_order"),
        (9, "bad_order_date"), (9, "bad_ship_date"), (9, "unknown_customer"),
    ]


def test_label_shortening(spark):
    name28, name29 = "x" * 28, "é" * 29
    df = spark.createDataFrame([(name28,), (name29,)], "n string")
    assert [r[0] for r in df.select(shorten("n", 28)).collect()] == [name28, "é" * 28 + "…"]


def test_csv_round_trip_keeps_commas_quotes_and_plain_numbers(spark, tmp_path):
    df = spark.createDataFrame([('Desk, "Oak" – Large', 30183482011.33, 12.5)], "name string, total_revenue double, x_pct double")
    path = str(tmp_path / "report")
    write_csv(df, path)
    back = read_csv(spark, path).first()
    assert back.name == 'Desk, "Oak" – Large'
    assert back.total_revenue == "30183482011.33"
    assert back.x_pct == "12.5"


def test_schema_mismatch_is_loud(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1,)], "region_id bigint").write.parquet(os.path.join(folder, "regions"))
    with pytest.raises(SchemaMismatch, match="missing"):
        read_table(spark, folder, "regions")
    spark.createDataFrame([(1, "x", 2.5)], "product_id int, product_name string, unit_price double").write.parquet(
        os.path.join(folder, "products"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "products")


def test_strict_read_finds_a_column_missing_in_one_file(spark, tmp_path):
    folder = str(tmp_path)
    whole = spark.createDataFrame([(1, "Ann", None, 1, "Consumer")], RAW_SCHEMAS["customers"]).coalesce(1)
    path = os.path.join(folder, "customers")
    whole.write.parquet(path)
    assert read_strictly(spark, folder, "customers").count() == 1
    whole.write.mode("append").parquet(path)
    assert read_strictly(spark, folder, "customers").count() == 2
    whole.drop("segment").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="segment is missing"):
        read_strictly(spark, folder, "customers")


def test_strict_read_wants_optional_columns_too(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], RAW_SCHEMAS["order_headers"]).drop("status").write.parquet(os.path.join(folder, "order_headers"))
    assert read_table(spark, folder, "order_headers").count() == 0
    with pytest.raises(SchemaMismatch, match="status is missing"):
        read_strictly(spark, folder, "order_headers")


def test_tables_are_found_behind_a_file_address(spark, tmp_path):
    regions = spark.createDataFrame(REGIONS, RAW_SCHEMAS["regions"])
    for layout in ("regions", "regions.parquet"):
        regions.write.parquet(str(tmp_path / layout / layout))
        assert read_table(spark, f"file://{tmp_path}/{layout}", "regions").count() == len(REGIONS)


def test_declared_schema_read(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame(REGIONS, RAW_SCHEMAS["regions"]).write.parquet(os.path.join(folder, "regions"))
    assert rows(read_table(spark, folder, "regions").orderBy("region_id")) == REGIONS


def test_no_python_udfs_and_partial_rank_limit(spark):
    t = conform(raw_tables(spark))
    from tillroll.plans import regions

    plan = regions.top_customers(t)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    for build in (revenue.monthly_revenue, products.top_products, regions.regional_sales, kpis.kpi_summary):
        text = build(t)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_conformed_reports_do_not_depend_on_partitioning(spark):
    raw = raw_tables(spark)
    shuffled = type(raw)(*(df.repartition(7) for _, df in raw.items()))
    assert rows(revenue.monthly_revenue(conform(raw))) == rows(revenue.monthly_revenue(conform(shuffled)))


def test_latest_version_ignores_arrival_order(spark):
    later = dt.datetime(2025, 6, 1)
    headers = [(1, 1, "2024-01-01", None, "Pending", later), (1, 1, "2024-01-01", "2024-01-03", "Completed", LOADED)]
    assert rows(conform_orders(spark.createDataFrame(headers, RAW_SCHEMAS["order_headers"])).select("status")) == [("Pending",)]


def test_month_end_counts_match_brute_force(spark):
    from tillroll.plans import history

    t = dt.datetime
    headers = [
        (10, 1, "2023-06-01", None, "Pending", t(2023, 6, 1)),
        (10, 1, "2023-06-01", None, "Shipped", t(2023, 11, 30)),
        (10, 1, "2023-06-01", None, "Completed", t(2024, 3, 5)),
        (10, 1, "2023-06-01", None, None, t(2024, 3, 20)),
        (10, 1, "2023-06-01", None, None, t(2024, 3, 20)),
        (10, 1, "2023-06-01", None, "Returned", t(2026, 2, 1)),
        (11, 2, "2025-12-01", None, "Lost", None),
        (11, 2, "2025-12-01", None, "Pending", t(2025, 12, 31, 23, 59, 59, 999999)),
        (12, 3, "2026-01-02", None, "Pending", t(2026, 1, 2)),
        (13, 3, "2024-07-02", None, "Pending", t(2024, 7, 2)),
        (13, 3, "2024-07-02", None, "Completed", t(2024, 7, 31)),
        (13, 3, "2024-07-02", None, "Cancelled", t(2025, 1, 1)),
    ]
    raw = raw_tables(spark, order_headers=headers)
    want = {}
    for year in (2024, 2025):
        for month in range(1, 13):
            as_of = t(year + month // 12, month % 12 + 1, 1) - dt.timedelta(microseconds=1)
            latest = {}
            for order_id, _, _, _, status, loaded in headers:
                if loaded is not None and loaded <= as_of and (order_id not in latest or loaded > latest[order_id][0]):
                    latest[order_id] = (loaded, status)
            for _, status in latest.values():
                key = (f"{year}-{month:02d}", status)
                want[key] = want.get(key, 0) + 1
    got = {(r.month, r.status): r.orders for r in history.orders_as_of_month_end(raw.order_headers).collect()}
    assert got == want


def test_churn_counts_a_three_month_gap_as_active_and_a_longer_one_as_a_lapse(spark):
    from tillroll.plans import customers

    # Customer 1 orders in January and April 2024 (never lapses); customer 2 in January
    # and June (lapses in April, returns in June). Order 3 has no lines and is ignored.
    headers = [
        (1, 1, "2024-01-05", None, "Completed", LOADED),
        (2, 1, "2024-04-05", None, "Completed", LOADED),
        (3, 2, "2024-03-01", None, "Completed", LOADED),
        (4, 2, "2024-01-20", None, "Completed", LOADED),
        (5, 2, "2024-06-30", None, "Completed", LOADED),
    ]
    items = [(i, order_id, 1, 1, 0.0, 10.0, LOADED) for i, order_id in enumerate([1, 2, 4, 5], start=1)]
    t = conform(raw_tables(spark, order_headers=headers, order_items=items))
    assert rows(customers.customer_churn_by_month(t)) == [
        ("2024-01", 2, 2, 0, 0, 0, 2),
        ("2024-02", 2, 2, 0, 0, 0, 0),
        ("2024-03", 2, 2, 0, 0, 0, 0),
        ("2024-04", 2, 1, 1, 1, 0, 0),
        ("2024-05", 2, 1, 1, 0, 0, 0),
        ("2024-06", 2, 2, 0, 0, 1, 0),
    ]


@pytest.mark.parametrize("run_bits, block_bits", [(20, 40), (0, 1)])
def test_status_changes_with_null_keys_match_brute_force(spark, run_bits, block_bits):
    from tillroll.plans import history

    t = dt.datetime
    versions = [
        (None, "Pending", t(2024, 1, 1)),
        (None, "Shipped", t(2024, 1, 1, 0, 0, 1)),
        (20, "Pending", None),
        (20, "Pending", t(2024, 2, 1)),
        (20, None, t(2024, 2, 1, 0, 0, 0, 5)),
        (20, None, t(2024, 2, 1, 0, 0, 0, 5)),
        (20, "Shipped", t(2024, 3, 15)),
        (20, "Completed", t(2025, 6, 1)),
        (21, "Pending", None),
        (21, "Completed", t(2024, 5, 5)),
        (22, "Pending", t(2024, 5, 5)),
    ]
    headers = [(order_id, 1, "2024-01-01", None, status, loaded) for order_id, status, loaded in versions]
    raw = raw_tables(spark, order_headers=headers)
    want = []
    for order_id in {v[0] for v in versions}:
        own = sorted({(v[2], v[1]) for v in versions if v[0] == order_id}, key=lambda x: (x[0] is not None, x[0] or t.min))
        for (_, before), (loaded, after) in zip(own, own[1:]):
            if before != after:
                want.append((order_id, before, after, loaded))
    got = rows(history.order_status_changes(raw.order_headers, run_bits, block_bits))
    key = lambda r: (r[0] is not None, r[0] or 0, r[3])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_lines_of_a_hot_order_are_spread_over_tasks(spark):
    items = spark.range(30_000).select(
        F.col("id").alias("item_id"), F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).cast("long").alias("order_id"), F.lit(1).cast("long").alias("product_id"),
        F.lit(1).cast("long").alias("quantity"), F.lit(0.0).alias("discount"), F.lit(1.0).alias("revenue"), F.lit(LATER).alias("loaded_at"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = conform_order_lines(items.union(items.where("order_id = 1")))
        shares = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(shares) == 30_000 and max(shares) < 6_000
