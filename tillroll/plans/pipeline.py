"""Bundles of reports, published as tables or CSVs at a fixed place under their names."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.conform import Conformed
from tillroll.plans import customers, kpis, products, regions, revenue, shipping
from tillroll.plans.facts import SharedFacts
from tillroll.sources.schemas import RAW_TABLES
from tillroll.sources.sinks import read_csv, write_csv
from tillroll.sources.table_log import TableLog
from tillroll.sources.tables import read_strictly

#: Reports that are built at the same time.
AT_ONCE = 6

# Every summary report and panel dataset, by name.
REPORTS = {
    "monthly_revenue": revenue.monthly_revenue,
    "top_products": products.top_products,
    "regional_sales": regions.regional_sales,
    "category_revenue": products.category_revenue,
    "segment_kpis": regions.segment_kpis,
    "mom_growth": revenue.mom_growth,
    "running_total": revenue.running_total,
    "top_customers": regions.top_customers,
    "region_product_rank": regions.region_product_rank,
    "discount_impact": products.discount_impact,
    "quarterly_revenue": revenue.quarterly_revenue,
    "shipping_days_by_region": regions.shipping_days_by_region,
    "kpi_summary": kpis.kpi_summary,
    "revenue_trend": revenue.revenue_trend,
    "kpi_scorecards": kpis.kpi_scorecards,
    "top_products_panel": kpis.top_products_panel,
    "region_panel": kpis.region_panel,
    "subcategory_revenue": products.subcategory_revenue,
    "status_breakdown": revenue.status_breakdown,
    "daily_revenue": revenue.daily_revenue,
    "yearly_summary": revenue.yearly_summary,
    "monthly_revenue_filled": revenue.monthly_revenue_filled,
    "quarterly_growth": revenue.quarterly_growth,
    "year_over_year_growth": revenue.year_over_year_growth,
    "rolling_revenue_by_region": regions.rolling_revenue_by_region,
    "monthly_revenue_by_region": regions.monthly_revenue_by_region,
    "monthly_revenue_by_category": regions.monthly_revenue_by_category,
    "region_category_revenue": regions.region_category_revenue,
    "region_segment_rollup": regions.region_segment_rollup,
    "top_products_by_category": products.top_products_by_category,
    "top_products_by_region": regions.top_products_by_region,
    "top_customers_by_region": regions.top_customers_by_region,
    "product_sales_summary": products.product_sales_summary,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "monthly_active_customers": customers.monthly_active_customers,
    "new_customers_by_month": customers.new_customers_by_month,
    "cohort_retention": customers.cohort_retention,
    "repeat_purchase_counts": customers.repeat_purchase_counts,
    "order_size_distribution": shipping.order_size_distribution,
    "shipping_days_by_month": shipping.shipping_days_by_month,
    "shipping_days_distribution": shipping.shipping_days_distribution,
    "discount_band_by_category": products.discount_band_by_category,
    "discount_band_by_month": revenue.discount_band_by_month,
}


# The eight standard reports, in export order.
STANDARD_REPORTS = tuple((name, REPORTS[name]) for name in (
    "monthly_revenue", "top_products", "regional_sales", "category_revenue", "segment_kpis", "mom_growth", "running_total", "top_customers"))

DASHBOARD_PANELS = ("kpi_scorecards", "revenue_trend", "category_revenue", "top_products_panel", "region_panel")


def report_builders() -> dict[str, Callable[[Conformed], DataFrame]]:
    """Every report and panel dataset, by name."""
    return dict(REPORTS)


def known(names: Iterable[str]) -> list[str]:
    """``names`` without repetitions; fails if one is no report."""
    chosen = list(dict.fromkeys(names))
    if unknown := sorted(set(chosen) - set(REPORTS)):
        raise ValueError(f"unknown reports: {', '.join(unknown)}")
    return chosen


def run_reports(t: Conformed, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Lazy reports by name; the eight standard reports when ``names`` is None."""
    chosen = [name for name, _ in STANDARD_REPORTS] if names is None else known(names)
    return {name: REPORTS[name](t) for name in chosen}


def publish(spark: SparkSession, tables: dict[str, DataFrame], place: Callable[[str], str], label: str, as_csv: bool = False) -> DataFrame:
    """Replace each table in its fixed place, ``place(name)``; (label, row_count) of what is there now.

    Most reports are small, so several are built at a time. Each becomes visible when it is
    complete; a run that fails leaves the others as they are.
    """
    def replaced(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        log = TableLog(spark, place(name))
        if not as_csv:
            return name, log.write(df).count()
        folder = log.new_folder()
        write_csv(df, f"{log.folder}/{folder}")
        version = log.replace(folder, df.schema, {"format": "csv"})
        return name, read_csv(spark, log.paths(version)[0]).count()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        counts = list(pool.map(replaced, tables.items()))
    return spark.createDataFrame(counts, f"{label} string, row_count bigint")


def staged_facts(spark: SparkSession, t: Conformed, folder: str) -> Conformed:
    """``t`` with its conformed orders and lines written once as Parquet under ``folder``
    and read back; the dimensions are kept as they are.

    A bundle of reports built on the result shares one dedupe of the fact tables
    instead of repeating it per report, and each report's scan of the stored facts is
    column-pruned. The write goes through Spark's commit protocol, so a lost executor
    only reruns its tasks.
    """
    for name in ("orders", "order_items"):
        getattr(t, name).write.mode("overwrite").parquet(os.path.join(folder, name))
    return Conformed(
        regions=t.regions,
        products=t.products,
        customers=t.customers,
        orders=spark.read.parquet(os.path.join(folder, "orders")),
        order_items=spark.read.parquet(os.path.join(folder, "order_items")),
    )


def shared_facts(spark: SparkSession, t: Conformed, folder: str) -> SharedFacts:
    """``t`` for a bundle of reports: what several of them work out from the facts is written once under ``folder``."""
    def store(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    lines = t.order_items.select("order_id", "product_id", "quantity", "discount", "revenue")
    return SharedFacts(t.regions, t.products, t.customers, store("orders", t.orders.drop("loaded_at")), store("order_items", lines), store)


def load_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of the raw tables; a column missing in any file, or of another type, fails."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
        for name, df in [(name, read_strictly(spark, folder, name)) for name in RAW_TABLES]
    ]
    return reduce(DataFrame.unionByName, parts)


def _count_sql(name: str, statement: str, label: str) -> str:
    return f"SELECT '{name}' AS {label}, count(*)::BIGINT AS row_count FROM ({statement})"


# DuckDB reference statements over the raw tables.
LOAD_TYPED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}"
    for name in ("regions", "products", "customers", "order_headers", "order_items")
)


def _standard_report_sql() -> dict[str, str]:
    from tillroll.plans import products as p
    from tillroll.plans import regions as r
    from tillroll.plans import revenue as v

    return {
        "monthly_revenue": v.MONTHLY_REVENUE_SQL,
        "top_products": p.TOP_PRODUCTS_SQL,
        "regional_sales": r.REGIONAL_SALES_SQL,
        "category_revenue": p.CATEGORY_REVENUE_SQL,
        "segment_kpis": r.SEGMENT_KPIS_SQL,
        "mom_growth": v.MOM_GROWTH_SQL,
        "running_total": v.RUNNING_TOTAL_SQL,
        "top_customers": r.TOP_CUSTOMERS_SQL,
    }


EXPORT_REPORT_CSVS_SQL = " UNION ALL ".join(
    _count_sql(name, sql, "report_name") for name, sql in _standard_report_sql().items()
)


def _refresh_sql() -> str:
    from tillroll.operators.conform import CONFORM_ORDER_LINES_SQL, CONFORM_ORDERS_SQL

    parts = [("regions", "SELECT * FROM regions"), ("products", "SELECT * FROM products"),
             ("customers", "SELECT * FROM customers"), ("orders", CONFORM_ORDERS_SQL),
             ("order_items", CONFORM_ORDER_LINES_SQL)]
    return " UNION ALL ".join(_count_sql(name, sql, "table_name") for name, sql in parts)


REFRESH_TABLES_SQL = _refresh_sql()


def _dashboard_sql() -> str:
    from tillroll.plans import kpis as k
    from tillroll.plans import products as p
    from tillroll.plans import revenue as v

    parts = {
        "kpi_scorecards": k.KPI_SCORECARDS_SQL,
        "revenue_trend": v.REVENUE_TREND_SQL,
        "category_revenue": p.CATEGORY_REVENUE_SQL,
        "top_products_panel": k.TOP_PRODUCTS_PANEL_SQL,
        "region_panel": k.REGION_PANEL_SQL,
    }
    return " UNION ALL ".join(_count_sql(name, sql, "table_name") for name, sql in parts.items())


DASHBOARD_REFRESH_SQL = _dashboard_sql()


def _published_sql() -> str:
    from tillroll.plans import customers as c
    from tillroll.plans import kpis as k
    from tillroll.plans import products as p
    from tillroll.plans import regions as r
    from tillroll.plans import revenue as v
    from tillroll.plans import shipping as s

    found = {}
    for name in REPORTS:
        found[name] = next(getattr(module, f"{name.upper()}_SQL") for module in (v, p, r, k, c, s) if hasattr(module, f"{name.upper()}_SQL"))
    return " UNION ALL ".join(_count_sql(name, sql, "report_name") for name, sql in found.items())


PUBLISH_REPORTS_SQL = _published_sql()
