"""Frames shared by many reports.

Order lines are aggregated to one row per order *before* they meet the orders table, so
the large join is order-to-order (both sides unique on order_id) and a distinct order
count becomes a plain row count. Customer-level totals are likewise formed before the
join to customers, so a customer placing a large share of all orders collapses map-side
instead of landing on one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, quarter_label, year_label
from tillroll.operators.conform import Conformed
from tillroll.operators.joins import join_dimension


@dataclass(frozen=True)
class SharedFacts(Conformed):
    """Conformed tables for a bundle of reports.

    A frame that several reports build on goes through ``store`` when the first of them
    asks for it; the others read it from there.
    """

    store: Callable[[str, DataFrame], DataFrame]
    stored: dict[str, DataFrame] = field(default_factory=dict)


def shared(near: str | None = None) -> Callable:
    """Let the reports of a bundle share the frame that a function builds from the tables.

    Rows with equal ``near`` are stored together, so later groupings by that column combine
    before they shuffle. Spark splits a value with very many rows over several files.
    """
    def sharing(build: Callable[[Conformed], DataFrame]) -> Callable[[Conformed], DataFrame]:
        name = build.__name__

        @wraps(build)
        def found(t: Conformed) -> DataFrame:
            if not isinstance(t, SharedFacts):
                return build(t)
            if name not in t.stored:
                df = build(t)
                t.stored[name] = t.store(name, df.hint("rebalance", near) if near else df)
            return t.stored[name]

        return found

    return sharing


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order_id: line_count, units, revenue (exact cents, NULL if all NULL), revenue_lines."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count("revenue").alias("revenue_lines"),
    )


@shared(near="customer_id")
def order_facts(t: Conformed) -> DataFrame:
    """Current orders with at least one line, one row each, with their line totals.

    Columns: order_id, customer_id, order_date, ship_date, status, month, line_count,
    units, revenue, revenue_lines. Lines of orders that never arrived drop out, and so
    do orders without lines. Status is not filtered.
    """
    totals = order_line_totals(t.order_items)
    orders = t.orders.select("order_id", "customer_id", "order_date", "ship_date", "status")
    return orders.join(totals, "order_id", "inner").withColumn("month", month_label("order_date"))


def with_period_labels(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add year and quarter labels of a date column."""
    return df.withColumn("year", year_label(date_col)).withColumn("quarter", quarter_label(date_col))


def customer_regions(t: Conformed) -> DataFrame:
    """Customers with a known region: customer_id, customer_name, segment, region_id, region_name."""
    return join_dimension(
        t.customers.select("customer_id", "customer_name", "segment", "region_id"),
        t.regions.select("region_id", "region_name"),
        "region_id",
    )


@shared()
def line_orders(t: Conformed) -> DataFrame:
    """Lines of current orders, each with its order's customer_id and order_date (inner join)."""
    orders = t.orders.select("order_id", "customer_id", "order_date")
    lines = t.order_items.select("order_id", "product_id", "quantity", "discount", "revenue")
    return lines.join(orders, "order_id", "inner").drop("order_id")


def product_catalogue(t: Conformed) -> DataFrame:
    """The product dimension."""
    return t.products


# DuckDB statement prefix used by the reference SQL of the reports: the raw tables
# registered under their own names, conformed the same way (latest order version,
# one line per item_id, strict ISO dates, decimal money).
CONFORMED_CTES_SQL = """
WITH orders_c AS (
    SELECT order_id, customer_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
           CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(ship_date, '%Y-%m-%d')::DATE END AS ship_date,
           status, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
          FROM order_headers) WHERE rn = 1
),
lines_c AS (
    SELECT item_id, order_id, product_id, quantity,
           discount::DECIMAL(5,4) AS discount, revenue::DECIMAL(18,2) AS revenue, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY loaded_at) AS rn
          FROM order_items) WHERE rn = 1
),
facts_c AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.ship_date, o.status,
           strftime(o.order_date, '%Y-%m') AS month,
           count(*) AS line_count, sum(l.quantity) AS units,
           sum(l.revenue) AS revenue, count(l.revenue) AS revenue_lines
    FROM orders_c o JOIN lines_c l ON o.order_id = l.order_id
    GROUP BY ALL
)
"""


def half_up_sql(numerator: str, denominator: str, places: int, scale_up: int = 1, scale_down: int = 1) -> str:
    """DuckDB text of an exactly rounded ratio of two whole-number expressions."""
    n = f"(({numerator})::HUGEINT * {scale_up * 10**places})"
    d = f"(({denominator})::HUGEINT * {scale_down})"
    return (
        f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) "
        f"/ {10**places}::DOUBLE END)"
    )
