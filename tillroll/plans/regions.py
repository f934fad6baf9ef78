"""Region, segment and customer-ranking reports.

Order facts are summed per customer before the join to customers, so the hot account
that places a large share of orders is combined map-side; region and segment totals
are sums of those per-customer rows (each order belongs to exactly one customer, so
distinct order counts add up). Rank cut-offs filter on rank() directly so Spark can
apply a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.functions.money import as_double, money_ratio, rounded_ratio, share_pct
from tillroll.operators.ordering import sort_small
from tillroll.operators.conform import Conformed
from tillroll.operators.joins import join_dimension
from tillroll.plans.facts import (
    CONFORMED_CTES_SQL,
    customer_regions,
    half_up_sql,
    line_orders,
    order_facts,
    product_catalogue,
    shared,
)


def customer_totals(t: Conformed, *keys) -> DataFrame:
    """Per customer_id (and extra keys) of order facts: orders, revenue, lines."""
    return order_facts(t).groupBy("customer_id", *keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
    )


def _region_totals(t: Conformed, *keys) -> DataFrame:
    c = customer_totals(t, *keys).join(customer_regions(t), "customer_id", "inner")
    return c.groupBy("region_id", "region_name", *keys).agg(
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").alias("revenue"),
    )


def regional_sales(t: Conformed) -> DataFrame:
    """Orders, customers, revenue and revenue share per region (customers without a known region drop out)."""
    r = _region_totals(t)
    total = F.sum("revenue").over(Window.partitionBy())
    return r.select(
        "region_name",
        F.col("orders").cast("long").alias("total_orders"),
        F.col("customers").cast("long").alias("unique_customers"),
        as_double("revenue").alias("total_revenue"),
        as_double(share_pct(F.col("revenue"), total)).alias("revenue_share_pct"),
        "region_id",
    ).transform(sort_small, F.desc_nulls_last("total_revenue"), "region_id").drop("region_id")


def segment_kpis(t: Conformed) -> DataFrame:
    """Orders, customers, revenue and revenue *per order* for each segment text (NULL its own group)."""
    c = customer_totals(t).join(t.customers.select("customer_id", "segment"), "customer_id", "inner")
    s = c.groupBy("segment").agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    return s.select(
        "segment",
        F.col("orders").cast("long").alias("total_orders"),
        F.col("customers").cast("long").alias("unique_customers"),
        as_double("revenue").alias("total_revenue"),
        as_double(money_ratio(F.col("revenue"), F.col("orders"))).alias("avg_order_value"),
    ).transform(sort_small, F.desc_nulls_last("total_revenue"), F.asc_nulls_first("segment"))


@shared()
def region_product_totals(t: Conformed) -> DataFrame:
    """Per (region_id, region_name, product_id): revenue and units over current orders' lines."""
    per_customer = line_orders(t).groupBy("customer_id", "product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    return (
        per_customer.join(customer_regions(t), "customer_id", "inner")
        .groupBy("region_id", "region_name", "product_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    )


def _region_rank():
    return F.rank().over(Window.partitionBy("region_id").orderBy(F.desc_nulls_last("revenue")))


def region_product_rank(t: Conformed) -> DataFrame:
    """Every product's revenue and rank (ties share, gaps follow) within each region."""
    r = region_product_totals(t).join(product_catalogue(t), "product_id", "inner")
    return r.select(
        "region_name",
        "product_name",
        "category",
        as_double("revenue").alias("total_revenue"),
        _region_rank().cast("int").alias("region_rank"),
        "product_id",
    ).transform(sort_small, "region_name", "region_rank", "product_id").drop("product_id")


def top_products_by_region(t: Conformed, n: int = 5) -> DataFrame:
    """Products with rank <= ``n`` by revenue in each region, ties included."""
    r = region_product_totals(t).join(product_catalogue(t), "product_id", "inner")
    ranked = r.select("region_name", "product_id", "product_name", "revenue", _region_rank().alias("rk"))
    return ranked.where(F.col("rk") <= n).select(
        "region_name",
        "product_id",
        "product_name",
        as_double("revenue").alias("total_revenue"),
        F.col("rk").cast("int").alias("region_rank"),
    ).transform(sort_small, "region_name", "region_rank", "product_id")


def region_category_revenue(t: Conformed) -> DataFrame:
    """Revenue and units per (region, category text), with the category's share of its region."""
    r = region_product_totals(t).join(product_catalogue(t), "product_id", "inner")
    g = r.groupBy("region_id", "region_name", "category").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units")
    )
    region_total = F.sum("revenue").over(Window.partitionBy("region_id"))
    return g.select(
        "region_name",
        "category",
        as_double("revenue").alias("total_revenue"),
        F.col("units").cast("long").alias("units_sold"),
        as_double(share_pct(F.col("revenue"), region_total)).alias("share_of_region_pct"),
    ).transform(sort_small, "region_name", "category")


def top_customers(t: Conformed, n: int = 10) -> DataFrame:
    """Customers whose revenue rank is <= ``n`` (ties included, so more rows can return)."""
    c = customer_totals(t).join(customer_regions(t), "customer_id", "inner")
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("revenue")))
    ranked = c.select("customer_id", "customer_name", "segment", "region_name", "revenue", "orders", rank.alias("rk"))
    return ranked.where(F.col("rk") <= n).select(
        "customer_id",
        "customer_name",
        "segment",
        "region_name",
        as_double("revenue").alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
        F.col("rk").cast("int").alias("revenue_rank"),
    ).transform(sort_small, "revenue_rank", "customer_id")


def top_customers_by_region(t: Conformed, n: int = 3) -> DataFrame:
    """Customers with revenue rank <= ``n`` inside their region, ties included."""
    c = customer_totals(t).join(customer_regions(t), "customer_id", "inner")
    rank = F.rank().over(Window.partitionBy("region_id").orderBy(F.desc_nulls_last("revenue")))
    ranked = c.select("region_name", "customer_id", "customer_name", "revenue", "orders", rank.alias("rk"))
    return ranked.where(F.col("rk") <= n).select(
        "region_name",
        "customer_id",
        "customer_name",
        as_double("revenue").alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
        F.col("rk").cast("int").alias("region_rank"),
    ).transform(sort_small, "region_name", "region_rank", "customer_id")


def shipping_days_by_region(t: Conformed) -> DataFrame:
    """Mean days from order to shipment per region over all current orders (lines not read).

    The mean covers orders with both dates valid; negative values are kept.
    """
    days = F.datediff("ship_date", "order_date")
    per_customer = t.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(days).alias("days"), F.count(days).alias("shipped")
    )
    r = per_customer.join(customer_regions(t), "customer_id", "inner").groupBy("region_id", "region_name").agg(
        F.sum("orders").alias("orders"), F.sum("days").alias("days"), F.sum("shipped").alias("shipped")
    )
    return r.select(
        "region_name",
        as_double(rounded_ratio(F.col("days"), F.col("shipped"), 2)).alias("avg_days_to_ship"),
        F.col("orders").cast("long").alias("total_orders"),
        "region_id",
    ).transform(sort_small, F.asc_nulls_last("avg_days_to_ship"), "region_id").drop("region_id")


def monthly_revenue_by_region(t: Conformed) -> DataFrame:
    """Revenue and distinct orders per (order month, region)."""
    r = _region_totals(t, "month")
    return r.select(
        "month",
        "region_name",
        as_double("revenue").alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
    ).transform(sort_small, F.asc_nulls_first("month"), "region_name")


def monthly_revenue_by_category(t: Conformed) -> DataFrame:
    """Revenue and units per (order month, category text)."""
    lines = line_orders(t).withColumn("month", month_label("order_date"))
    per_product = lines.groupBy("month", "product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    g = per_product.join(product_catalogue(t), "product_id", "inner").groupBy("month", "category").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units")
    )
    return g.select(
        "month",
        "category",
        as_double("revenue").alias("total_revenue"),
        F.col("units").cast("long").alias("units_sold"),
    ).transform(sort_small, F.asc_nulls_first("month"), "category")


def region_segment_rollup(t: Conformed) -> DataFrame:
    """Revenue and orders per (region, segment), per region, and in total (a rollup)."""
    c = customer_totals(t).join(customer_regions(t), "customer_id", "inner")
    g = c.rollup("region_name", "segment").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "region_segment").when(F.col("gid") == 1, "region").otherwise("total")
    return g.select(
        level.alias("level"),
        "region_name",
        "segment",
        as_double("revenue").alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
    ).transform(sort_small, "level", F.asc_nulls_first("region_name"), F.asc_nulls_first("segment"))


def rolling_revenue_by_region(t: Conformed, window: int = 3) -> DataFrame:
    """Monthly revenue per region (valid order dates only) with a trailing mean of ``window`` rows."""
    facts = order_facts(t).where(F.col("order_date").isNotNull())
    per_customer = facts.groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue"))
    r = per_customer.join(customer_regions(t), "customer_id", "inner").groupBy("region_id", "region_name", "month").agg(
        F.sum("revenue").alias("revenue")
    )
    frame = Window.partitionBy("region_id").orderBy("month").rowsBetween(-(window - 1), Window.currentRow)
    mean = money_ratio(F.sum("revenue").over(frame), F.count("revenue").over(frame))
    return r.select(
        "region_name",
        "month",
        as_double("revenue").alias("total_revenue"),
        as_double(mean).alias("rolling_avg_revenue"),
    ).transform(sort_small, "region_name", "month")


def approx_distinct_customers_by_region(t: Conformed, rsd: float = 0.01) -> DataFrame:
    """Exact orders and a HyperLogLog estimate of distinct customers per region."""
    j = join_dimension(order_facts(t).select("order_id", "customer_id"), customer_regions(t), "customer_id")
    g = j.groupBy("region_id", "region_name").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_id", rsd).alias("customers")
    )
    return g.select(
        "region_name",
        F.col("orders").cast("long").alias("total_orders"),
        F.col("customers").cast("long").alias("unique_customers"),
    ).transform(sort_small, "region_name")


# DuckDB reference statements over the raw tables.
_REGION_FACTS_SQL = CONFORMED_CTES_SQL + """
, rf AS (SELECT f.*, c.customer_name, c.segment, r.region_id, r.region_name
         FROM facts_c f JOIN customers c ON f.customer_id = c.customer_id JOIN regions r ON c.region_id = r.region_id)
"""

REGIONAL_SALES_SQL = _REGION_FACTS_SQL + f"""
, g AS (SELECT region_id, region_name, count(*) AS orders, count(DISTINCT customer_id) AS customers,
               sum(revenue) AS rev FROM rf GROUP BY 1, 2)
SELECT region_name, orders::BIGINT AS total_orders, customers::BIGINT AS unique_customers,
       rev::DOUBLE AS total_revenue,
       {half_up_sql("rev * 100", "sum(rev) OVER () * 100", 1, scale_up=100)} AS revenue_share_pct
FROM g ORDER BY total_revenue DESC NULLS LAST, region_id
"""

SEGMENT_KPIS_SQL = CONFORMED_CTES_SQL + f"""
, g AS (SELECT c.segment, count(*) AS orders, count(DISTINCT f.customer_id) AS customers, sum(f.revenue) AS rev
        FROM facts_c f JOIN customers c ON f.customer_id = c.customer_id GROUP BY 1)
SELECT segment, orders::BIGINT AS total_orders, customers::BIGINT AS unique_customers, rev::DOUBLE AS total_revenue,
       {half_up_sql("rev * 100", "orders", 2, scale_down=100)} AS avg_order_value
FROM g ORDER BY total_revenue DESC NULLS LAST, segment NULLS FIRST
"""

_REGION_PRODUCT_SQL = CONFORMED_CTES_SQL + """
, rp AS (SELECT r.region_id, r.region_name, p.product_id, p.product_name, p.category,
                sum(l.revenue) AS rev, sum(l.quantity) AS units
         FROM lines_c l JOIN orders_c o ON l.order_id = o.order_id
         JOIN customers c ON o.customer_id = c.customer_id JOIN regions r ON c.region_id = r.region_id
         JOIN products p ON l.product_id = p.product_id GROUP BY ALL)
"""

REGION_PRODUCT_RANK_SQL = _REGION_PRODUCT_SQL + """
SELECT region_name, product_name, category, rev::DOUBLE AS total_revenue,
       rank() OVER (PARTITION BY region_id ORDER BY rev DESC NULLS LAST)::INTEGER AS region_rank
FROM rp ORDER BY region_name, region_rank, product_id
"""

TOP_PRODUCTS_BY_REGION_SQL = _REGION_PRODUCT_SQL + """
SELECT region_name, product_id, product_name, total_revenue, region_rank FROM (
  SELECT region_name, product_id, product_name, rev::DOUBLE AS total_revenue,
         rank() OVER (PARTITION BY region_id ORDER BY rev DESC NULLS LAST)::INTEGER AS region_rank FROM rp)
WHERE region_rank <= 5 ORDER BY 1, 5, 2
"""

REGION_CATEGORY_REVENUE_SQL = _REGION_PRODUCT_SQL + f"""
, g AS (SELECT region_id, region_name, category, sum(rev) AS rev, sum(units) AS units FROM rp GROUP BY 1, 2, 3)
SELECT region_name, category, rev::DOUBLE AS total_revenue, units::BIGINT AS units_sold,
       {half_up_sql("rev * 100", "sum(rev) OVER (PARTITION BY region_id) * 100", 1, scale_up=100)} AS share_of_region_pct
FROM g ORDER BY 1, 2
"""

TOP_CUSTOMERS_SQL = _REGION_FACTS_SQL + """
, c AS (SELECT customer_id, customer_name, segment, region_name, sum(revenue) AS rev, count(*) AS orders
        FROM rf GROUP BY ALL)
SELECT * FROM (
  SELECT customer_id, customer_name, segment, region_name, rev::DOUBLE AS total_revenue, orders::BIGINT AS total_orders,
         rank() OVER (ORDER BY rev DESC NULLS LAST)::INTEGER AS revenue_rank FROM c)
WHERE revenue_rank <= 10 ORDER BY revenue_rank, customer_id
"""

TOP_CUSTOMERS_BY_REGION_SQL = _REGION_FACTS_SQL + """
, c AS (SELECT region_id, region_name, customer_id, customer_name, sum(revenue) AS rev, count(*) AS orders
        FROM rf GROUP BY ALL)
SELECT * FROM (
  SELECT region_name, customer_id, customer_name, rev::DOUBLE AS total_revenue, orders::BIGINT AS total_orders,
         rank() OVER (PARTITION BY region_id ORDER BY rev DESC NULLS LAST)::INTEGER AS region_rank FROM c)
WHERE region_rank <= 3 ORDER BY 1, 6, 2
"""

SHIPPING_DAYS_BY_REGION_SQL = CONFORMED_CTES_SQL + f"""
, g AS (SELECT r.region_id, r.region_name, count(*) AS orders, sum(o.ship_date - o.order_date) AS days,
               count(o.ship_date - o.order_date) AS shipped
        FROM orders_c o JOIN customers c ON o.customer_id = c.customer_id JOIN regions r ON c.region_id = r.region_id
        GROUP BY 1, 2)
SELECT region_name, {half_up_sql("days", "shipped", 2)} AS avg_days_to_ship, orders::BIGINT AS total_orders
FROM g ORDER BY avg_days_to_ship NULLS LAST, region_id
"""

MONTHLY_REVENUE_BY_REGION_SQL = _REGION_FACTS_SQL + """
SELECT month, region_name, sum(revenue)::DOUBLE AS total_revenue, count(*)::BIGINT AS total_orders
FROM rf GROUP BY month, region_id, region_name ORDER BY month NULLS FIRST, region_name
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = CONFORMED_CTES_SQL + """
SELECT strftime(o.order_date, '%Y-%m') AS month, p.category, sum(l.revenue)::DOUBLE AS total_revenue,
       sum(l.quantity)::BIGINT AS units_sold
FROM lines_c l JOIN orders_c o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

REGION_SEGMENT_ROLLUP_SQL = _REGION_FACTS_SQL + """
SELECT CASE grouping(region_name, segment) WHEN 0 THEN 'region_segment' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region_name, segment, sum(revenue)::DOUBLE AS total_revenue, count(*)::BIGINT AS total_orders
FROM rf GROUP BY ROLLUP (region_name, segment) ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST
"""

ROLLING_REVENUE_BY_REGION_SQL = _REGION_FACTS_SQL + f"""
, g AS (SELECT region_id, region_name, month, sum(revenue) AS rev FROM rf WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT region_name, month, rev::DOUBLE AS total_revenue,
       {half_up_sql("sum(rev) OVER w * 100", "count(rev) OVER w", 2, scale_down=100)} AS rolling_avg_revenue
FROM g WINDOW w AS (PARTITION BY region_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY 1, 2
"""
