"""What cancelled and returned orders, discounts and late lines cost the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, utc_date
from tillroll.functions.money import as_double, cents, share_pct
from tillroll.operators.conform import Conformed
from tillroll.operators.ordering import sort_small
from tillroll.plans.facts import CONFORMED_CTES_SQL, half_up_sql, product_catalogue

# Order statuses whose revenue does not stay with the shop.
REVERSED_STATUSES = ("Cancelled", "Returned")

# A line is late when it lands more than this many days after its order date.
LATE_AFTER_DAYS = 5


def product_return_rates(t: Conformed) -> DataFrame:
    """Per sold product: orders and revenue in total and on cancelled or returned orders.

    Lines of current orders only (inner join on order_id). Each (order, product) is
    summed first, so an order counts once per product however many lines it has. That
    happens before the join, so that no task groups and joins at the same time.
    """
    orders = t.orders.select("order_id", F.col("status").isin(*REVERSED_STATUSES).alias("reversed"))
    per_order = t.order_items.groupBy("order_id", "product_id").agg(F.sum("revenue").alias("revenue")).join(orders, "order_id", "inner")
    reversed_flag = F.coalesce(F.col("reversed"), F.lit(False))
    p = per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(reversed_flag).alias("reversed_orders"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(reversed_flag, F.col("revenue"))).alias("reversed_revenue"),
    ).join(product_catalogue(t), "product_id", "inner")
    return p.select(
        "product_id",
        "product_name",
        "category",
        F.col("orders").cast("long").alias("total_orders"),
        F.col("reversed_orders").cast("long").alias("returned_orders"),
        as_double("revenue").alias("total_revenue"),
        as_double(F.coalesce("reversed_revenue", F.lit(0))).alias("returned_revenue"),
        as_double(share_pct(F.coalesce("reversed_revenue", F.lit(0)), F.col("revenue"))).alias("returned_revenue_pct"),
    ).transform(sort_small, "product_id")


def monthly_discount_rate(t: Conformed) -> DataFrame:
    """Per order month: list value of the lines sold, the discount given on it, and its share.

    List value is catalogue price x quantity; a NULL discount counts as none. Lines of
    unknown products have no list price and are left out.
    """
    price = product_catalogue(t).select("product_id", cents("unit_price").alias("unit_price"))
    lines = t.order_items.join(price, "product_id", "inner")
    list_value = F.col("unit_price") * F.col("quantity").cast("decimal(20,0)")
    given = list_value * F.coalesce(F.col("discount"), F.lit(0).cast("decimal(5,4)"))
    per_order = lines.groupBy("order_id").agg(F.sum(list_value).alias("list_value"), F.sum(given).alias("given"))
    orders = t.orders.select("order_id", month_label("order_date").alias("month"))
    m = per_order.join(orders, "order_id", "inner").groupBy("month").agg(
        F.sum("list_value").alias("list_value"), F.sum("given").alias("given")
    )
    return m.select(
        "month",
        as_double(F.round("list_value", 2)).alias("list_value"),
        as_double(F.round("given", 2)).alias("discount_value"),
        as_double(share_pct(F.round("given", 2), F.round("list_value", 2))).alias("discount_rate_pct"),
    ).transform(sort_small, F.asc_nulls_first("month"))


def late_line_arrivals(t: Conformed, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC month in which lines landed: lines, lines landing late, and their revenue.

    Lines of current orders with a valid order date; a line is late when it lands more
    than ``late_after_days`` days after its order date.
    """
    orders = t.orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    landed = utc_date("loaded_at")
    lines = t.order_items.join(orders, "order_id", "inner").select(
        month_label(landed).alias("landed_month"),
        (F.datediff(landed, F.col("order_date")) > late_after_days).alias("late"),
        "revenue",
    )
    m = lines.groupBy("landed_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("late").alias("late_lines"),
        F.sum(F.when(F.col("late"), F.col("revenue"))).alias("late_revenue"),
    )
    return m.select(
        "landed_month",
        F.col("lines").cast("long"),
        F.col("late_lines").cast("long"),
        as_double(F.coalesce("late_revenue", F.lit(0))).alias("late_revenue"),
    ).transform(sort_small, "landed_month")


# DuckDB reference statements over the raw tables.
PRODUCT_RETURN_RATES_SQL = CONFORMED_CTES_SQL + f"""
, po AS (SELECT l.order_id, l.product_id, coalesce(o.status IN ('Cancelled', 'Returned'), false) AS rev,
                sum(l.revenue) AS revenue
         FROM lines_c l JOIN orders_c o ON l.order_id = o.order_id GROUP BY 1, 2, 3),
p AS (SELECT product_id, count(*) AS orders, count(*) FILTER (WHERE rev) AS rorders, sum(revenue) AS revenue,
             coalesce(sum(revenue) FILTER (WHERE rev), 0) AS rrev FROM po GROUP BY 1)
SELECT p.product_id, c.product_name, c.category, orders::BIGINT AS total_orders, rorders::BIGINT AS returned_orders,
       revenue::DOUBLE AS total_revenue, rrev::DOUBLE AS returned_revenue,
       {half_up_sql("rrev * 100", "revenue * 100", 1, scale_up=100)} AS returned_revenue_pct
FROM p JOIN products c ON p.product_id = c.product_id ORDER BY 1
"""

MONTHLY_DISCOUNT_RATE_SQL = CONFORMED_CTES_SQL + f"""
, m AS (SELECT strftime(o.order_date, '%Y-%m') AS month,
               sum(p.unit_price::DECIMAL(18,2) * l.quantity) AS lv,
               sum(p.unit_price::DECIMAL(18,2) * l.quantity * coalesce(l.discount, 0)) AS given
        FROM lines_c l JOIN products p ON l.product_id = p.product_id JOIN orders_c o ON l.order_id = o.order_id
        GROUP BY 1)
SELECT month, round(lv, 2)::DOUBLE AS list_value, round(given, 2)::DOUBLE AS discount_value,
       {half_up_sql("round(given, 2) * 100", "round(lv, 2) * 100", 1, scale_up=100)} AS discount_rate_pct
FROM m ORDER BY 1 NULLS FIRST
"""

LATE_LINE_ARRIVALS_SQL = CONFORMED_CTES_SQL + f"""
, x AS (SELECT strftime(timezone('UTC', l.loaded_at)::DATE, '%Y-%m') AS landed_month,
               (timezone('UTC', l.loaded_at)::DATE - o.order_date) > {LATE_AFTER_DAYS} AS late, l.revenue
        FROM lines_c l JOIN orders_c o ON l.order_id = o.order_id WHERE o.order_date IS NOT NULL)
SELECT landed_month, count(*)::BIGINT AS lines, count(*) FILTER (WHERE late)::BIGINT AS late_lines,
       coalesce(sum(revenue) FILTER (WHERE late), 0)::DOUBLE AS late_revenue
FROM x GROUP BY 1 ORDER BY 1
"""
