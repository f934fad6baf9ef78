"""Shipping times, order sizes and arrival lags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date, month_label, utc_date
from tillroll.functions.money import as_double, rounded_ratio
from tillroll.operators.ordering import sort_small
from tillroll.operators.conform import Conformed
from tillroll.plans.facts import CONFORMED_CTES_SQL, half_up_sql, order_line_totals


def _days_to_ship():
    return F.datediff("ship_date", "order_date")


def shipping_days_by_month(t: Conformed) -> DataFrame:
    """Per order month: current orders, orders with both dates valid, and their mean days to ship."""
    days = _days_to_ship()
    g = t.orders.groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(days).alias("shipped"), F.sum(days).alias("days")
    )
    return g.select(
        "month",
        F.col("orders").cast("long").alias("total_orders"),
        F.col("shipped").cast("long").alias("shipped_orders"),
        as_double(rounded_ratio(F.col("days"), F.col("shipped"), 2)).alias("avg_days_to_ship"),
    ).transform(sort_small, F.asc_nulls_first("month"))


def shipping_days_distribution(t: Conformed) -> DataFrame:
    """Number of current orders per days-to-ship value (both dates valid; negatives kept)."""
    g = t.orders.select(_days_to_ship().alias("days_to_ship")).where(F.col("days_to_ship").isNotNull())
    return g.groupBy("days_to_ship").agg(F.count(F.lit(1)).cast("long").alias("orders")).select(
        F.col("days_to_ship").cast("int"), "orders"
    ).transform(sort_small, "days_to_ship")


def ship_before_order(t: Conformed) -> DataFrame:
    """Current orders with both dates valid whose ship date precedes the order date."""
    early = F.datediff("order_date", "ship_date")
    return t.orders.where(early > 0).select(
        "order_id", "order_date", "ship_date", early.cast("int").alias("days_early")
    )


def order_size_distribution(t: Conformed) -> DataFrame:
    """Number of current orders per count of their lines (0 for orders without lines)."""
    counts = order_line_totals(t.order_items).select("order_id", "line_count")
    sized = t.orders.select("order_id").join(counts, "order_id", "left").select(
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count")
    )
    return sized.groupBy("line_count").agg(F.count(F.lit(1)).cast("long").alias("orders")).transform(sort_small, "line_count")


def arrival_lag_distribution(raw_headers: DataFrame) -> DataFrame:
    """Days from order date to an order's first landing (UTC date of its earliest loaded_at)."""
    first = raw_headers.groupBy("order_id").agg(F.min(F.struct("loaded_at", "order_date")).alias("first"))
    lag = F.datediff(utc_date(F.col("first.loaded_at")), iso_date(F.col("first.order_date")))
    g = first.select(lag.alias("lag_days")).where(F.col("lag_days").isNotNull())
    return g.groupBy("lag_days").agg(F.count(F.lit(1)).cast("long").alias("orders")).select(
        F.col("lag_days").cast("int"), "orders"
    ).transform(sort_small, "lag_days")


# DuckDB reference statements over the raw tables.
SHIPPING_DAYS_BY_MONTH_SQL = CONFORMED_CTES_SQL + f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*)::BIGINT AS total_orders,
       count(ship_date - order_date)::BIGINT AS shipped_orders,
       {half_up_sql("sum(ship_date - order_date)", "count(ship_date - order_date)", 2)} AS avg_days_to_ship
FROM orders_c GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SHIPPING_DAYS_DISTRIBUTION_SQL = CONFORMED_CTES_SQL + """
SELECT (ship_date - order_date)::INTEGER AS days_to_ship, count(*)::BIGINT AS orders
FROM orders_c WHERE ship_date IS NOT NULL AND order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SHIP_BEFORE_ORDER_SQL = CONFORMED_CTES_SQL + """
SELECT order_id, order_date, ship_date, (order_date - ship_date)::INTEGER AS days_early
FROM orders_c WHERE ship_date < order_date ORDER BY 1
"""

ORDER_SIZE_DISTRIBUTION_SQL = CONFORMED_CTES_SQL + """
SELECT coalesce(n, 0)::BIGINT AS line_count, count(*)::BIGINT AS orders
FROM orders_c o LEFT JOIN (SELECT order_id, count(*) AS n FROM lines_c GROUP BY 1) l ON o.order_id = l.order_id
GROUP BY 1 ORDER BY 1
"""

ARRIVAL_LAG_DISTRIBUTION_SQL = """
WITH f AS (SELECT order_id, arg_min_null(order_date, loaded_at) AS d, min(loaded_at) AS t FROM order_headers GROUP BY 1),
g AS (SELECT (timezone('UTC', t)::DATE - CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                            THEN try_strptime(d, '%Y-%m-%d')::DATE END)::INTEGER AS lag_days FROM f)
SELECT lag_days, count(*)::BIGINT AS orders FROM g WHERE lag_days IS NOT NULL GROUP BY 1 ORDER BY 1
"""
