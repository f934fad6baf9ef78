"""Headline figures and the datasets behind the dashboard panels.

Everything stays a DataFrame: the headline row, top region included, comes from one
aggregate per customer, with the top category attached as a scalar subquery, and
scorecards are that row unpivoted. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import percent_label, shorten
from tillroll.functions.money import as_double, count_label, dollars_label, money_ratio, share_pct
from tillroll.operators.ordering import sort_small
from tillroll.operators.conform import Conformed
from tillroll.plans import products, regions
from tillroll.plans.facts import CONFORMED_CTES_SQL, customer_regions, half_up_sql


def _headline(t: Conformed) -> DataFrame:
    """total_revenue (decimal), total_orders, avg_order_value (decimal), top_region, top_category."""
    by_region = regions.customer_totals(t).join(customer_regions(t), "customer_id", "left").groupBy("region_id", "region_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    place = F.when(F.col("region_id").isNotNull(), F.struct(F.col("revenue").isNull(), -F.col("revenue"), "region_id"))
    totals = by_region.agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(38,2)")).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.min_by("region_name", place).alias("top_region"),
    )
    top_category = products.category_revenue(t).limit(1).select("category").scalar()
    return totals.select(
        "total_revenue",
        "total_orders",
        money_ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "top_region",
        top_category.alias("top_category"),
    )


def kpi_summary(t: Conformed) -> DataFrame:
    """One row: total revenue and orders over the monthly report, revenue per order, top region and category."""
    h = _headline(t)
    return h.select(
        as_double("total_revenue").alias("total_revenue"),
        "total_orders",
        as_double("avg_order_value").alias("avg_order_value"),
        "top_region",
        "top_category",
    )


def kpi_scorecards(t: Conformed) -> DataFrame:
    """The headline figures as four formatted rows: position, label, value."""
    h = _headline(t)
    def card(position: int, label: str, value):
        return F.struct(F.lit(position).alias("position"), F.lit(label).alias("label"), value.alias("value"))

    cards = F.array(
        card(1, "Total Revenue", dollars_label(F.col("total_revenue"), 0)),
        card(2, "Total Orders", count_label(F.col("total_orders"))),
        card(3, "Avg Order Value", dollars_label(F.col("avg_order_value"), 2)),
        card(4, "Top Region", F.col("top_region")),
    )
    return h.select(F.inline(cards)).select(
        F.col("position").cast("int"), F.col("label"), F.col("value")
    ).transform(sort_small, "position")


def top_products_panel(t: Conformed, n: int = 8) -> DataFrame:
    """The first ``n`` rows of the top products report, with bar labels."""
    top = products.top_products(t, n)
    position = F.row_number().over(Window.orderBy(F.desc_nulls_last("total_revenue"), "product_id"))
    return top.select(
        position.cast("int").alias("position"),
        "product_id",
        shorten("product_name", 28).alias("label"),
        "category",
        "total_revenue",
        dollars_label(F.col("total_revenue").cast("decimal(38,2)"), 0).alias("value_label"),
    ).transform(sort_small, "position")


def region_panel(t: Conformed) -> DataFrame:
    """The regional report smallest-revenue first, with share labels."""
    r = regions._region_totals(t)
    total = F.sum("revenue").over(Window.partitionBy())
    with_share = r.select("region_id", "region_name", "revenue", share_pct(F.col("revenue"), total).alias("share"))
    position = F.row_number().over(Window.orderBy(F.asc_nulls_first("revenue"), F.desc("region_id")))
    return with_share.select(
        position.cast("int").alias("position"),
        "region_name",
        as_double("revenue").alias("total_revenue"),
        percent_label(F.col("share"), 1).alias("share_label"),
    ).transform(sort_small, "position")


# DuckDB reference statement for kpi_summary over the raw tables.
KPI_SUMMARY_SQL = CONFORMED_CTES_SQL + f"""
, t AS (SELECT coalesce(sum(revenue), 0) AS rev, count(*) AS orders FROM facts_c),
r AS (SELECT r.region_name FROM facts_c f JOIN customers c ON f.customer_id = c.customer_id
      JOIN regions r ON c.region_id = r.region_id GROUP BY r.region_id, r.region_name
      ORDER BY sum(f.revenue) DESC NULLS LAST, r.region_id LIMIT 1),
k AS (SELECT p.category FROM lines_c l JOIN products p ON l.product_id = p.product_id GROUP BY 1
      ORDER BY sum(l.revenue) DESC NULLS LAST, 1 LIMIT 1)
SELECT rev::DOUBLE AS total_revenue, orders::BIGINT AS total_orders,
       {half_up_sql("rev * 100", "orders", 2, scale_down=100)} AS avg_order_value,
       (SELECT region_name FROM r) AS top_region, (SELECT category FROM k) AS top_category
FROM t
"""

_REGIONS_RANKED_SQL = CONFORMED_CTES_SQL + """
, rg AS (SELECT r.region_id, r.region_name, sum(f.revenue) AS rev
         FROM facts_c f JOIN customers c ON f.customer_id = c.customer_id JOIN regions r ON c.region_id = r.region_id
         GROUP BY 1, 2)
"""

REGION_PANEL_SQL = _REGIONS_RANKED_SQL + f"""
SELECT row_number() OVER (ORDER BY rev NULLS FIRST, region_id DESC)::INTEGER AS position, region_name,
       rev::DOUBLE AS total_revenue,
       printf('%.1f%%', {half_up_sql("rev * 100", "sum(rev) OVER () * 100", 1, scale_up=100)}) AS share_label
FROM rg ORDER BY 1
"""

TOP_PRODUCTS_PANEL_SQL = CONFORMED_CTES_SQL + """
, t AS (SELECT p.product_id, p.product_name, p.category, sum(l.revenue) AS rev
        FROM lines_c l JOIN products p ON l.product_id = p.product_id GROUP BY ALL
        ORDER BY rev DESC NULLS LAST, p.product_id LIMIT 8)
SELECT row_number() OVER (ORDER BY rev DESC NULLS LAST, product_id)::INTEGER AS position, product_id,
       CASE WHEN length(product_name) > 28 THEN substr(product_name, 1, 28) || '…' ELSE product_name END AS label,
       category, rev::DOUBLE AS total_revenue,
       '$' || format('{:,}', round_even(rev, 0)::BIGINT) AS value_label
FROM t ORDER BY 1
"""

KPI_SCORECARDS_SQL = f"""
WITH k AS ({KPI_SUMMARY_SQL})
SELECT 1 AS position, 'Total Revenue' AS label, '$' || format('{{:,}}', round_even(total_revenue, 0)::BIGINT) AS value FROM k
UNION ALL SELECT 2, 'Total Orders', format('{{:,}}', total_orders) FROM k
UNION ALL SELECT 3, 'Avg Order Value', '$' || format('{{:,.2f}}', avg_order_value) FROM k
UNION ALL SELECT 4, 'Top Region', top_region FROM k
"""
