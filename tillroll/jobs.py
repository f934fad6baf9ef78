"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Each job reads the five raw tables with their declared schemas, conforms them and
returns its report as a lazy DataFrame. Jobs that write (exports, table refreshes,
upserts, quarantines, streams) write under a fresh folder from
:func:`tillroll.session.output_dir` and return what they wrote, read back. The report
logic lives in :mod:`tillroll.plans` and works on any bundle of DataFrames.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import merge
from tillroll.operators.ordering import sort_small
from tillroll.operators.conform import Conformed, conform, conform_order_lines, conform_orders, distinct_lines
from tillroll.plans import (
    clusters,
    customers,
    forecast,
    history,
    kpis,
    pipeline,
    products,
    quality,
    regions,
    revenue,
    shipping,
    sql_reports,
)
from tillroll.session import output_dir, published_dir, resumed_dir
from tillroll.sources.table_log import TableLog
from tillroll.sources.tables import RawTables, read_raw_tables

# Orders loaded before this instant form the existing table of the merge job.
MERGE_CUTOFF = "2025-07-01T00:00:00Z"


def raw(spark: SparkSession, path: str) -> RawTables:
    return read_raw_tables(spark, path)


def tables(spark: SparkSession, path: str) -> Conformed:
    return conform(read_raw_tables(spark, path))


# Revenue over time

def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, distinct orders and mean line revenue per order month."""
    return revenue.monthly_revenue(tables(spark, path))


def mom_growth(spark: SparkSession, path: str) -> DataFrame:
    """Month-over-month revenue growth."""
    return revenue.mom_growth(tables(spark, path))


def running_total(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue with its cumulative total."""
    return revenue.running_total(tables(spark, path))


def revenue_trend(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue with a three-month trailing mean."""
    return revenue.revenue_trend(tables(spark, path))


def quarterly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue and orders per calendar quarter."""
    return revenue.quarterly_revenue(tables(spark, path))


def quarterly_growth(spark: SparkSession, path: str) -> DataFrame:
    """Quarter-over-quarter revenue growth."""
    return revenue.quarterly_growth(tables(spark, path))


def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, orders and lines per order day."""
    return revenue.daily_revenue(tables(spark, path))


def yearly_summary(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, orders, customers and revenue per order per year."""
    return revenue.yearly_summary(tables(spark, path))


def monthly_revenue_filled(spark: SparkSession, path: str) -> DataFrame:
    """Gap-free monthly revenue series."""
    return revenue.monthly_revenue_filled(tables(spark, path))


def year_over_year_growth(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    return revenue.year_over_year_growth(tables(spark, path))


def status_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Orders and revenue per order status."""
    return revenue.status_breakdown(tables(spark, path))


def discount_band_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Lines and revenue per discount band and order month."""
    return revenue.discount_band_by_month(tables(spark, path))


def order_totals(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, units and lines per order."""
    return revenue.order_totals(tables(spark, path))


def monthly_revenue_trend_fit(spark: SparkSession, path: str) -> DataFrame:
    """Least-squares trend line of monthly revenue."""
    return forecast.monthly_revenue_trend_fit(tables(spark, path))


def monthly_revenue_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Trend-and-season forecast of the months after the last order month."""
    return forecast.monthly_revenue_forecast(tables(spark, path))


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile order revenue per month."""
    return forecast.approx_order_value_quantiles(tables(spark, path))


# Products

def top_products(spark: SparkSession, path: str) -> DataFrame:
    """Ten highest-revenue products."""
    return products.top_products(tables(spark, path))


def category_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, units and share per category."""
    return products.category_revenue(tables(spark, path))


def subcategory_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, units and lines per category and sub-category."""
    return products.subcategory_revenue(tables(spark, path))


def discount_impact(spark: SparkSession, path: str) -> DataFrame:
    """Lines, revenue and revenue per unit per discount band."""
    return products.discount_impact(tables(spark, path))


def discount_band_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Lines and revenue per discount band within each category."""
    return products.discount_band_by_category(tables(spark, path))


def product_sales_summary(spark: SparkSession, path: str) -> DataFrame:
    """Sales figures for every catalogue product."""
    return products.product_sales_summary(tables(spark, path))


def top_products_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Three highest-revenue products per category, ties included."""
    return products.top_products_by_category(tables(spark, path))


def unsold_products(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue products on no order line."""
    r = raw(spark, path)
    return products.unsold_products(conform(r), r.order_items)


def approx_top_products(spark: SparkSession, path: str) -> DataFrame:
    """Products on at least 1% of order lines."""
    return products.approx_top_products(tables(spark, path))


def product_pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """Orders holding each pair of products."""
    return products.product_pair_counts(tables(spark, path))


def price_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every order line priced from the catalogue."""
    r = raw(spark, path)
    return products.price_order_lines(r.order_items, r.products)


def revenue_mismatch_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines whose stored revenue differs from the catalogue price."""
    r = raw(spark, path)
    return products.revenue_mismatch_lines(r.order_items, r.products)


# Regions, segments and customer rankings

def regional_sales(spark: SparkSession, path: str) -> DataFrame:
    """Orders, customers, revenue and share per region."""
    return regions.regional_sales(tables(spark, path))


def segment_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Orders, customers, revenue and revenue per order per segment."""
    return regions.segment_kpis(tables(spark, path))


def region_product_rank(spark: SparkSession, path: str) -> DataFrame:
    """Every product's revenue rank within each region."""
    return regions.region_product_rank(tables(spark, path))


def top_products_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Five highest-revenue products per region, ties included."""
    return regions.top_products_by_region(tables(spark, path))


def region_category_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per region and category with the share of the region."""
    return regions.region_category_revenue(tables(spark, path))


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customers ranked in the top ten by revenue, ties included."""
    return regions.top_customers(tables(spark, path))


def top_customers_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Three highest-revenue customers per region, ties included."""
    return regions.top_customers_by_region(tables(spark, path))


def shipping_days_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Mean days to ship and orders per region."""
    return regions.shipping_days_by_region(tables(spark, path))


def monthly_revenue_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue and orders per region."""
    return regions.monthly_revenue_by_region(tables(spark, path))


def monthly_revenue_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue and units per category."""
    return regions.monthly_revenue_by_category(tables(spark, path))


def region_segment_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Revenue and orders by region and segment with subtotals and a total."""
    return regions.region_segment_rollup(tables(spark, path))


def rolling_revenue_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue per region with a three-month trailing mean."""
    return regions.rolling_revenue_by_region(tables(spark, path))


def approx_distinct_customers_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Exact orders and estimated distinct customers per region."""
    return regions.approx_distinct_customers_by_region(tables(spark, path))


# Customers

def monthly_active_customers(spark: SparkSession, path: str) -> DataFrame:
    """Distinct ordering customers per month."""
    return customers.monthly_active_customers(tables(spark, path))


def approx_monthly_active_customers(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return customers.approx_monthly_active_customers(tables(spark, path))


def new_customers_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Customers per month of their first order."""
    return customers.new_customers_by_month(tables(spark, path))


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Active customers per first-order cohort and months since."""
    return customers.cohort_retention(tables(spark, path))


def days_between_orders(spark: SparkSession, path: str) -> DataFrame:
    """Days since each customer's previous order."""
    return customers.days_between_orders(tables(spark, path))


def repeat_purchase_counts(spark: SparkSession, path: str) -> DataFrame:
    """Customers per number of orders placed."""
    return customers.repeat_purchase_counts(tables(spark, path))


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    """Every customer's orders, revenue and first and last order dates."""
    return customers.customer_lifetime_value(tables(spark, path))


def inactive_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customers who never placed an order."""
    r = raw(spark, path)
    return customers.inactive_customers(r.customers, r.order_headers)


def customer_value_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Customers grouped into value clusters by k-means on recency, frequency and revenue."""
    return clusters.customer_value_clusters(tables(spark, path))


# Shipping and arrival

def shipping_days_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Mean days to ship and orders per order month."""
    return shipping.shipping_days_by_month(tables(spark, path))


def shipping_days_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Orders per days-to-ship value."""
    return shipping.shipping_days_distribution(tables(spark, path))


def ship_before_order(spark: SparkSession, path: str) -> DataFrame:
    """Orders shipped before they were placed."""
    return shipping.ship_before_order(tables(spark, path))


def order_size_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Orders per count of lines."""
    return shipping.order_size_distribution(tables(spark, path))


def arrival_lag_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Orders per days between order date and first landing."""
    return shipping.arrival_lag_distribution(raw(spark, path).order_headers)


# History

def order_status_changes(spark: SparkSession, path: str) -> DataFrame:
    """Status transitions between order versions."""
    return history.order_status_changes(raw(spark, path).order_headers)


def order_status_dwell_times(spark: SparkSession, path: str) -> DataFrame:
    """How long orders stay in each status."""
    return history.order_status_dwell_times(raw(spark, path).order_headers)


def orders_as_of_month_end(spark: SparkSession, path: str) -> DataFrame:
    """Order counts per status as known at each month end."""
    return history.orders_as_of_month_end(raw(spark, path).order_headers)


def merge_order_updates(spark: SparkSession, path: str) -> DataFrame:
    """Upsert late-loaded order versions into the orders table built from earlier loads.

    Writes the existing table, applies the batch in place, and returns the merged
    table with each order's action.
    """
    headers = raw(spark, path).order_headers
    cutoff = F.to_timestamp(F.lit(MERGE_CUTOFF))
    target = os.path.join(output_dir(spark, "merge_order_updates"), "orders")
    merge.upsert(spark, target, headers.where(F.col("loaded_at") < cutoff))
    changes = merge.upsert(spark, target, headers.where(F.col("loaded_at") >= cutoff)).select("order_id", "action")
    table = merge.read_table(spark, target)
    return table.join(changes, "order_id", "left").select(
        *[c for c in headers.columns], F.coalesce("action", F.lit("unchanged")).alias("action")
    )


# Data quality

def conform_orders_job(spark: SparkSession, path: str) -> DataFrame:
    """Typed current orders."""
    return conform_orders(raw(spark, path).order_headers)


def conform_order_lines_job(spark: SparkSession, path: str) -> DataFrame:
    """Typed order lines, one per item_id."""
    return conform_order_lines(raw(spark, path).order_items)


def dedupe_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Write the order lines without re-delivered copies and return the written table."""
    target = os.path.join(output_dir(spark, "dedupe_order_lines"), "order_items")
    distinct_lines(raw(spark, path).order_items).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def constraint_violations(spark: SparkSession, path: str) -> DataFrame:
    """Violations of keys, required columns and foreign keys in the raw tables."""
    return quality.constraint_violations(raw(spark, path))


def column_null_profile(spark: SparkSession, path: str) -> DataFrame:
    """Null and distinct counts of every raw column."""
    return quality.column_null_profile(raw(spark, path))


def quarantine_orders(spark: SparkSession, path: str) -> DataFrame:
    """Write valid current orders and quarantined ones; return the quarantine (order_id, reason)."""
    r = raw(spark, path)
    return _write_split(spark, quality.order_checks(r.order_headers, r.customers), "order_id", output_dir(spark, "quarantine_orders"))


def quarantine_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Write valid order lines and quarantined ones; return the quarantine (item_id, reason)."""
    r = raw(spark, path)
    checked = quality.line_checks(r.order_items, r.order_headers, r.products)
    return _write_split(spark, checked, "item_id", output_dir(spark, "quarantine_order_lines"))


def _write_split(spark: SparkSession, checked: DataFrame, key: str, base: str) -> DataFrame:
    """Write the checked rows once, then the clean and the quarantined ones from that copy."""
    checked.write.parquet(os.path.join(base, "_checked"))
    clean, bad = quality.split_checked(spark.read.schema(checked.schema).parquet(os.path.join(base, "_checked")), key)
    clean.write.mode("overwrite").parquet(os.path.join(base, "clean"))
    bad.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    return spark.read.schema(bad.schema).parquet(os.path.join(base, "quarantine"))


def orphan_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Order lines whose order never arrived."""
    r = raw(spark, path)
    return quality.orphan_order_lines(r.order_items, r.order_headers)


def orders_without_lines(spark: SparkSession, path: str) -> DataFrame:
    """Current orders that have no line."""
    r = raw(spark, path)
    return quality.orders_without_lines(r.order_headers, r.order_items)


# KPIs, panels and end-to-end runs

def kpi_summary(spark: SparkSession, path: str) -> DataFrame:
    """Headline revenue, orders, revenue per order, top region and top category."""
    return kpis.kpi_summary(tables(spark, path))


def kpi_scorecards(spark: SparkSession, path: str) -> DataFrame:
    """Headline figures as four formatted scorecards."""
    return kpis.kpi_scorecards(tables(spark, path))


def top_products_panel(spark: SparkSession, path: str) -> DataFrame:
    """Top eight products with bar labels."""
    return kpis.top_products_panel(tables(spark, path))


def region_panel(spark: SparkSession, path: str) -> DataFrame:
    """Regions in ascending revenue with share labels."""
    return kpis.region_panel(tables(spark, path))


def _staged(spark: SparkSession, path: str, job: str) -> Conformed:
    """The conformed tables, with the facts and their joins written once for all reports of a run."""
    return pipeline.shared_facts(spark, tables(spark, path), os.path.join(output_dir(spark, job), "_facts"))


def _published(spark: SparkSession, kind: str = "") -> Callable[[str], str]:
    return lambda name: published_dir(spark, os.path.join(kind, name))


def publish_reports(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Build all summary reports, or those named, and replace their published tables; rows per report.

    ``TableLog(spark, published_dir(spark, name)).read()`` gives the newest complete copy.
    """
    names = pipeline.known(pipeline.report_builders() if names is None else names)
    reports = pipeline.run_reports(_staged(spark, path, "publish_reports"), names)
    return pipeline.publish(spark, reports, _published(spark), "report_name")


def export_report_csvs(spark: SparkSession, path: str) -> DataFrame:
    """Replace the published CSVs of the eight standard reports; rows per report."""
    reports = pipeline.run_reports(_staged(spark, path, "report_csvs"))
    return pipeline.publish(spark, reports, _published(spark, "csv"), "report_name", as_csv=True)


def daily_reporting_run(spark: SparkSession, path: str) -> DataFrame:
    """Replace the conformed tables, export the standard reports built on them, return the headline row."""
    refresh_tables(spark, path)
    place = _published(spark, "tables")
    t = Conformed(*(TableLog(spark, place(f.name)).read() for f in fields(Conformed)))
    pipeline.publish(spark, pipeline.run_reports(t), _published(spark, "csv"), "report_name", as_csv=True)
    return kpis.kpi_summary(t)


def dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Replace every published dashboard panel dataset; rows per panel."""
    panels = pipeline.run_reports(_staged(spark, path, "dashboard"), pipeline.DASHBOARD_PANELS)
    return pipeline.publish(spark, panels, _published(spark, "panels"), "table_name")


def sales_mart(spark: SparkSession, path: str) -> DataFrame:
    """Bring the wide sales table, published as ``sales_mart``, up to date and return it."""
    from tillroll.streaming.mart import SalesMart
    from tillroll.streaming.sources import stream_identity

    source = " ".join(stream_identity(spark, path, name) for name in ("order_items", "order_headers"))
    mart = SalesMart(spark, path, published_dir(spark, "sales_mart"), source)
    return mart.bring_up_to_date(os.path.join(resumed_dir(spark, "sales_mart", source), "_checkpoint"))


def load_typed_tables(spark: SparkSession, path: str) -> DataFrame:
    """Row counts of the raw tables read with declared schemas."""
    return pipeline.load_typed_tables(spark, path)


def refresh_tables(spark: SparkSession, path: str) -> DataFrame:
    """Replace the five published conformed tables; rows per table."""
    return pipeline.publish(spark, dict(tables(spark, path).items()), _published(spark, "tables"), "table_name")


def standalone_sql_reports(spark: SparkSession, path: str) -> DataFrame:
    """Register the conformed tables as views and run every report statement; rows per statement."""
    facts = os.path.join(output_dir(spark, "sql_reports"), "_facts")
    sql_reports.register_views(pipeline.staged_facts(spark, tables(spark, path), facts))
    return sql_reports.statement_row_counts(spark)


# Streaming

def incremental_order_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Stream order_headers into the current-orders table until caught up; return the table."""
    from tillroll.streaming.sources import read_stream, stream_identity
    from tillroll.streaming.upsert import start_order_upsert

    base = resumed_dir(spark, "incremental_order_upsert", stream_identity(spark, path, "order_headers"))
    target = os.path.join(base, "orders")
    query = start_order_upsert(spark, read_stream(spark, path, "order_headers"), target, os.path.join(base, "_checkpoint"))
    query.awaitTermination()
    return merge.read_table(spark, target)


def streaming_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Stream order_items into totals per order until caught up; return the monthly revenue report."""
    from tillroll.streaming import reports
    from tillroll.streaming.sources import read_stream, stream_identity

    base = resumed_dir(spark, "streaming_monthly_revenue", stream_identity(spark, path, "order_items"))
    totals = os.path.join(base, "order_totals")
    reports.start_order_totals(read_stream(spark, path, "order_items"), totals, os.path.join(base, "_checkpoint")).awaitTermination()
    report = reports.monthly_revenue(reports.order_totals(spark, totals), tables(spark, path))
    return reports.stored(report, os.path.join(output_dir(spark, "streaming_monthly_revenue"), "monthly_revenue")).transform(sort_small, F.asc_nulls_first("month"))


def streaming_region_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Stream order_items into totals per order until caught up; return the regional sales report."""
    from tillroll.streaming import reports
    from tillroll.streaming.sources import read_stream, stream_identity

    base = resumed_dir(spark, "streaming_region_revenue", stream_identity(spark, path, "order_items"))
    totals = os.path.join(base, "order_totals")
    reports.start_order_totals(read_stream(spark, path, "order_items"), totals, os.path.join(base, "_checkpoint")).awaitTermination()
    report = reports.regional_sales(reports.order_totals(spark, totals), tables(spark, path))
    return reports.stored(report, os.path.join(output_dir(spark, "streaming_region_revenue"), "regional_sales")).transform(sort_small, F.desc_nulls_last("total_revenue"))


def streaming_line_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Stream order_items through validation until caught up; return the quarantine (item_id, reason)."""
    from tillroll.streaming.quarantine import start_line_quarantine
    from tillroll.streaming.sources import read_stream, stream_identity

    base = resumed_dir(spark, "streaming_line_quarantine", stream_identity(spark, path, "order_items"))
    query = start_line_quarantine(read_stream(spark, path, "order_items"), raw(spark, path).products, base,
                                  os.path.join(base, "_checkpoint"))
    query.awaitTermination()
    quarantine = os.path.join(base, "quarantine")
    schema = "item_id bigint, reason string"
    if not merge.table_exists(spark, quarantine):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(quarantine).select("item_id", "reason")


# Customer churn and basket size

def customer_churn_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Per month: customers won so far, active in the last three months, lapsed, returning and new."""
    return customers.customer_churn_by_month(tables(spark, path))


def basket_size_by_segment(spark: SparkSession, path: str) -> DataFrame:
    """Per segment and order month: orders and mean lines, units and revenue per order."""
    return customers.basket_size_by_segment(tables(spark, path))


# Returns, discounts and late arrivals

def product_return_rates(spark: SparkSession, path: str) -> DataFrame:
    """Per product: orders and revenue on cancelled or returned orders and their share."""
    from tillroll.plans import returns

    return returns.product_return_rates(tables(spark, path))


def monthly_discount_rate(spark: SparkSession, path: str) -> DataFrame:
    """Per order month: list value, discount given and its share."""
    from tillroll.plans import returns

    return returns.monthly_discount_rate(tables(spark, path))


def late_line_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Per landing month: lines, late lines and late revenue."""
    from tillroll.plans import returns

    return returns.late_line_arrivals(tables(spark, path))


def monthly_revenue_forecast_backtest(spark: SparkSession, path: str) -> DataFrame:
    """Forecast error on the last six months when fitted on the months before them."""
    return forecast.monthly_revenue_forecast_backtest(tables(spark, path))


def product_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Up to ten products that each customer hasn't bought, best first."""
    from tillroll.plans import recommendations

    return recommendations.product_recommendations(spark, tables(spark, path))


def product_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Units of each product in the last three months and the next three, with forecasts."""
    from tillroll.plans import demand

    return demand.product_demand_forecast(spark, tables(spark, path))


def revenue_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """What six revenue reports count and leave out, and why."""
    from tillroll.plans import reconciliation

    return reconciliation.revenue_reconciliation(tables(spark, path))


def month_close_restatements(spark: SparkSession, path: str) -> DataFrame:
    """How far each month's revenue has moved since the month closed."""
    from tillroll.plans import reconciliation

    r = raw(spark, path)
    return reconciliation.month_close_restatements(r.order_headers, r.order_items)


def daily_revenue_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Days whose revenue is far from that of the same weekday before."""
    from tillroll.plans import reconciliation

    return reconciliation.daily_revenue_anomalies(tables(spark, path))
