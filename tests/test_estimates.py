"""Approximate and model-based jobs, checked against exact answers on the sample tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans.facts import order_facts


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_active_customers_within_five_percent(spark, sf):
    exact = {r.month: r.active_customers for r in jobs.monthly_active_customers(spark, sf).collect()}
    approx = {r.month: r.active_customers for r in jobs.approx_monthly_active_customers(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= max(1, 0.05 * n)


def test_approx_customers_by_region(spark, sf):
    exact = {r.region_name: (r.total_orders, r.unique_customers) for r in jobs.regional_sales(spark, sf).collect()}
    for r in jobs.approx_distinct_customers_by_region(spark, sf).collect():
        orders, customers = exact[r.region_name]
        assert r.total_orders == orders
        assert abs(r.unique_customers - customers) <= max(1, 0.05 * customers)


def test_order_value_quantiles_rank_error(spark, sf):
    t = jobs.tables(spark, sf)
    values = {}
    for r in order_facts(t).select("month", F.coalesce("revenue", F.lit(0)).cast("double").alias("v")).collect():
        values.setdefault(r.month, []).append(r.v)
    for r in jobs.approx_order_value_quantiles(spark, sf).collect():
        ordered = sorted(values[r.month])
        assert r.orders == len(ordered)
        for q, got in ((0.5, r.p50_order_value), (0.9, r.p90_order_value)):
            target = math.ceil(q * len(ordered))
            lo = sum(1 for v in ordered if v < got) + 1
            hi = sum(1 for v in ordered if v <= got)
            slack = max(1, 0.01 * len(ordered))
            assert lo - slack <= target <= hi + slack


def test_heavy_products(spark, sf):
    t = jobs.tables(spark, sf)
    counts = {r.product_id: r.n for r in t.order_items.where("product_id IS NOT NULL").groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.product_id: r.line_count for r in jobs.approx_top_products(spark, sf).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.005 * total and abs(n - counts[p]) <= 0.001 * total for p, n in got.items())


def test_value_clusters_cover_ordering_customers(spark, sf):
    clusters = jobs.customer_value_clusters(spark, sf)
    summary = clusters.groupBy("cluster").agg(F.avg("total_revenue").alias("mean")).orderBy("cluster").collect()
    assert [r.cluster for r in summary] == [0, 1, 2, 3]
    assert [r.mean for r in summary] == sorted(r.mean for r in summary)
    t = jobs.tables(spark, sf)
    ordering = order_facts(t).join(t.customers, "customer_id", "left_semi").select("customer_id").distinct()
    assert clusters.count() == clusters.select("customer_id").distinct().count() == ordering.count()


def test_forecast_follows_last_month(spark, sf):
    rows = jobs.monthly_revenue_forecast(spark, sf).collect()
    last = max(r.month for r in jobs.monthly_revenue_filled(spark, sf).collect())
    assert len(rows) == 6 and rows[0].month > last
    assert all(r.forecast_revenue >= 0 and r.trend_revenue is not None for r in rows)


def test_forecast_beats_flat_mean_on_held_out_months(spark, sf):
    from tillroll.plans.forecast import monthly_revenue_forecast_backtest

    t = jobs.tables(spark, sf)
    rows = monthly_revenue_forecast_backtest(t, holdout=6).collect()
    assert len(rows) == 6
    model_error = sum(r.abs_pct_error for r in rows) / len(rows)
    history = [r.total_revenue for r in jobs.monthly_revenue_filled(spark, sf).collect()][:-6]
    flat = sum(history) / len(history)
    flat_error = sum(abs(flat - r.actual_revenue) / r.actual_revenue * 100 for r in rows) / len(rows)
    assert model_error < 20 and model_error < flat_error
