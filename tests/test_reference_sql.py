"""Every job with a reference statement agrees with DuckDB on the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys in every column the
jobs read, so these comparisons exercise the cleaning rules end to end.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import diff_rows, duckdb_over
from tillroll import jobs
from tillroll.operators import conform, merge
from tillroll.plans import customers, forecast, history, kpis, mart, pipeline, products, quality, reconciliation, regions, returns, revenue, shipping, sql_reports

CASES = {
    "monthly_revenue": (jobs.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    "mom_growth": (jobs.mom_growth, revenue.MOM_GROWTH_SQL),
    "running_total": (jobs.running_total, revenue.RUNNING_TOTAL_SQL),
    "revenue_trend": (jobs.revenue_trend, revenue.REVENUE_TREND_SQL),
    "quarterly_revenue": (jobs.quarterly_revenue, revenue.QUARTERLY_REVENUE_SQL),
    "quarterly_growth": (jobs.quarterly_growth, revenue.QUARTERLY_GROWTH_SQL),
    "daily_revenue": (jobs.daily_revenue, revenue.DAILY_REVENUE_SQL),
    "yearly_summary": (jobs.yearly_summary, revenue.YEARLY_SUMMARY_SQL),
    "monthly_revenue_filled": (jobs.monthly_revenue_filled, revenue.MONTHLY_REVENUE_FILLED_SQL),
    "year_over_year_growth": (jobs.year_over_year_growth, revenue.YEAR_OVER_YEAR_GROWTH_SQL),
    "status_breakdown": (jobs.status_breakdown, revenue.STATUS_BREAKDOWN_SQL),
    "discount_band_by_month": (jobs.discount_band_by_month, revenue.DISCOUNT_BAND_BY_MONTH_SQL),
    "order_totals": (jobs.order_totals, revenue.ORDER_TOTALS_SQL),
    "monthly_revenue_trend_fit": (jobs.monthly_revenue_trend_fit, forecast.MONTHLY_REVENUE_TREND_FIT_SQL),
    "top_products": (jobs.top_products, products.TOP_PRODUCTS_SQL),
    "category_revenue": (jobs.category_revenue, products.CATEGORY_REVENUE_SQL),
    "subcategory_revenue": (jobs.subcategory_revenue, products.SUBCATEGORY_REVENUE_SQL),
    "discount_impact": (jobs.discount_impact, products.DISCOUNT_IMPACT_SQL),
    "discount_band_by_category": (jobs.discount_band_by_category, products.DISCOUNT_BAND_BY_CATEGORY_SQL),
    "product_sales_summary": (jobs.product_sales_summary, products.PRODUCT_SALES_SUMMARY_SQL),
    "top_products_by_category": (jobs.top_products_by_category, products.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "unsold_products": (jobs.unsold_products, products.UNSOLD_PRODUCTS_SQL),
    "approx_top_products": (jobs.approx_top_products, products.APPROX_TOP_PRODUCTS_SQL),
    "product_pair_counts": (jobs.product_pair_counts, products.PRODUCT_PAIR_COUNTS_SQL),
    "price_order_lines": (jobs.price_order_lines, products.PRICE_ORDER_LINES_SQL),
    "revenue_mismatch_lines": (jobs.revenue_mismatch_lines, products.REVENUE_MISMATCH_LINES_SQL),
    "regional_sales": (jobs.regional_sales, regions.REGIONAL_SALES_SQL),
    "segment_kpis": (jobs.segment_kpis, regions.SEGMENT_KPIS_SQL),
    "region_product_rank": (jobs.region_product_rank, regions.REGION_PRODUCT_RANK_SQL),
    "top_products_by_region": (jobs.top_products_by_region, regions.TOP_PRODUCTS_BY_REGION_SQL),
    "region_category_revenue": (jobs.region_category_revenue, regions.REGION_CATEGORY_REVENUE_SQL),
    "top_customers": (jobs.top_customers, regions.TOP_CUSTOMERS_SQL),
    "top_customers_by_region": (jobs.top_customers_by_region, regions.TOP_CUSTOMERS_BY_REGION_SQL),
    "shipping_days_by_region": (jobs.shipping_days_by_region, regions.SHIPPING_DAYS_BY_REGION_SQL),
    "monthly_revenue_by_region": (jobs.monthly_revenue_by_region, regions.MONTHLY_REVENUE_BY_REGION_SQL),
    "monthly_revenue_by_category": (jobs.monthly_revenue_by_category, regions.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    "region_segment_rollup": (jobs.region_segment_rollup, regions.REGION_SEGMENT_ROLLUP_SQL),
    "rolling_revenue_by_region": (jobs.rolling_revenue_by_region, regions.ROLLING_REVENUE_BY_REGION_SQL),
    "monthly_active_customers": (jobs.monthly_active_customers, customers.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    "new_customers_by_month": (jobs.new_customers_by_month, customers.NEW_CUSTOMERS_BY_MONTH_SQL),
    "cohort_retention": (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    "days_between_orders": (jobs.days_between_orders, customers.DAYS_BETWEEN_ORDERS_SQL),
    "repeat_purchase_counts": (jobs.repeat_purchase_counts, customers.REPEAT_PURCHASE_COUNTS_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    "inactive_customers": (jobs.inactive_customers, customers.INACTIVE_CUSTOMERS_SQL),
    "shipping_days_by_month": (jobs.shipping_days_by_month, shipping.SHIPPING_DAYS_BY_MONTH_SQL),
    "shipping_days_distribution": (jobs.shipping_days_distribution, shipping.SHIPPING_DAYS_DISTRIBUTION_SQL),
    "ship_before_order": (jobs.ship_before_order, shipping.SHIP_BEFORE_ORDER_SQL),
    "order_size_distribution": (jobs.order_size_distribution, shipping.ORDER_SIZE_DISTRIBUTION_SQL),
    "arrival_lag_distribution": (jobs.arrival_lag_distribution, shipping.ARRIVAL_LAG_DISTRIBUTION_SQL),
    "order_status_changes": (jobs.order_status_changes, history.ORDER_STATUS_CHANGES_SQL),
    "order_status_dwell_times": (jobs.order_status_dwell_times, history.ORDER_STATUS_DWELL_TIMES_SQL),
    "orders_as_of_month_end": (jobs.orders_as_of_month_end, history.ORDERS_AS_OF_MONTH_END_SQL),
    "merge_order_updates": (jobs.merge_order_updates, merge.MERGE_ORDER_UPDATES_SQL),
    "conform_orders": (jobs.conform_orders_job, conform.CONFORM_ORDERS_SQL),
    "conform_order_lines": (jobs.conform_order_lines_job, conform.CONFORM_ORDER_LINES_SQL),
    "dedupe_order_lines": (jobs.dedupe_order_lines, conform.DEDUPE_ORDER_LINES_SQL),
    "constraint_violations": (jobs.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    "column_null_profile": (jobs.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    "quarantine_orders": (jobs.quarantine_orders, quality.QUARANTINE_ORDERS_SQL),
    "quarantine_order_lines": (jobs.quarantine_order_lines, quality.QUARANTINE_ORDER_LINES_SQL),
    "orphan_order_lines": (jobs.orphan_order_lines, quality.ORPHAN_ORDER_LINES_SQL),
    "orders_without_lines": (jobs.orders_without_lines, quality.ORDERS_WITHOUT_LINES_SQL),
    "kpi_summary": (jobs.kpi_summary, kpis.KPI_SUMMARY_SQL),
    "kpi_scorecards": (jobs.kpi_scorecards, kpis.KPI_SCORECARDS_SQL),
    "top_products_panel": (jobs.top_products_panel, kpis.TOP_PRODUCTS_PANEL_SQL),
    "region_panel": (jobs.region_panel, kpis.REGION_PANEL_SQL),
    "export_report_csvs": (jobs.export_report_csvs, pipeline.EXPORT_REPORT_CSVS_SQL),
    "daily_reporting_run": (jobs.daily_reporting_run, kpis.KPI_SUMMARY_SQL),
    "load_typed_tables": (jobs.load_typed_tables, pipeline.LOAD_TYPED_TABLES_SQL),
    "refresh_tables": (jobs.refresh_tables, pipeline.REFRESH_TABLES_SQL),
    "streaming_monthly_revenue": (jobs.streaming_monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    "streaming_region_revenue": (jobs.streaming_region_revenue, regions.REGIONAL_SALES_SQL),
    "streaming_line_quarantine": (jobs.streaming_line_quarantine, quality.STREAMED_LINE_QUARANTINE_SQL),
    "incremental_order_upsert": (jobs.incremental_order_upsert, conform.CURRENT_ORDER_VERSIONS_SQL),
    "dashboard_refresh": (jobs.dashboard_refresh, pipeline.DASHBOARD_REFRESH_SQL),
    "standalone_sql_reports": (jobs.standalone_sql_reports, sql_reports.STATEMENT_ROW_COUNTS_SQL),
    "publish_reports": (jobs.publish_reports, pipeline.PUBLISH_REPORTS_SQL),
    "sales_mart": (jobs.sales_mart, mart.SALES_MART_SQL),
    "revenue_reconciliation": (jobs.revenue_reconciliation, reconciliation.REVENUE_RECONCILIATION_SQL),
    "month_close_restatements": (jobs.month_close_restatements, reconciliation.MONTH_CLOSE_RESTATEMENTS_SQL),
    "daily_revenue_anomalies": (jobs.daily_revenue_anomalies, reconciliation.DAILY_REVENUE_ANOMALIES_SQL),
    "product_return_rates": (jobs.product_return_rates, returns.PRODUCT_RETURN_RATES_SQL),
    "monthly_discount_rate": (jobs.monthly_discount_rate, returns.MONTHLY_DISCOUNT_RATE_SQL),
    "late_line_arrivals": (jobs.late_line_arrivals, returns.LATE_LINE_ARRIVALS_SQL),
    "customer_churn_by_month": (jobs.customer_churn_by_month, customers.CUSTOMER_CHURN_BY_MONTH_SQL),
    "basket_size_by_segment": (jobs.basket_size_by_segment, customers.BASKET_SIZE_BY_SEGMENT_SQL),
}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def con(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_statement(spark, con, odd_dir, name):
    job, statement = CASES[name]
    assert diff_rows(job(spark, odd_dir).collect(), con.sql(statement).fetchall()) == []


def test_sorted_reports_come_back_sorted(spark, odd_dir):
    months = [r.month for r in jobs.monthly_revenue(spark, odd_dir).collect()]
    assert months[0] is None and months[1:] == sorted(months[1:])
    revenue_desc = [r.total_revenue for r in jobs.regional_sales(spark, odd_dir).collect()]
    assert revenue_desc == sorted(revenue_desc, reverse=True)


@pytest.mark.parametrize("bits", [0, 2])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_days_between_orders_split_into_small_id_ranges(spark, data_root, bits, folder):
    """Narrow order_id ranges force most predecessors through the carry between runs."""
    path = os.path.join(data_root, folder)
    got = customers.days_between_orders(jobs.tables(spark, path), id_range_bits=bits).collect()
    assert diff_rows(got, duckdb_over(path).sql(customers.DAYS_BETWEEN_ORDERS_SQL).fetchall()) == []


@pytest.mark.parametrize("run_bits, block_bits", [(0, 1), (0, 62), (3, 30), (40, 41)])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_status_changes_split_into_small_runs(spark, data_root, run_bits, block_bits, folder):
    """Narrow runs and blocks send previous statuses through both carries."""
    path = os.path.join(data_root, folder)
    got = history.order_status_changes(jobs.raw(spark, path).order_headers, run_bits, block_bits).collect()
    assert diff_rows(got, duckdb_over(path).sql(history.ORDER_STATUS_CHANGES_SQL).fetchall()) == []
