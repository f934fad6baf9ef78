"""Conforming raw tables: current order versions, one row per order line, typed values.

Order versions combine map-side, so an order repeated millions of times collapses to one
row per task before it travels. So do copies of order lines; what is left is dealt by order
and line, so that an order with very many lines is spread over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date
from tillroll.functions.money import cents, fraction
from tillroll.sources.schemas import OPTIONAL_COLUMNS
from tillroll.sources.tables import RawTables

EARLIEST = "0001-01-01"


def latest_versions(headers: DataFrame, key: str = "order_id", version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows that share key and version are identical copies. Each column is chosen on its
    own, so that columns nobody reads are never scanned. Rows with a NULL version are
    never chosen over a versioned one.
    """
    at = F.coalesce(F.col(version), F.lit(EARLIEST).cast("timestamp"))
    latest = [F.max_by(c, at).alias(c) for c in headers.columns if c != key]
    return headers.groupBy(key).agg(*latest).select(*headers.columns)


def distinct_lines(items: DataFrame, key: str = "item_id") -> DataFrame:
    """One row per ``key``; re-delivered copies carry identical values."""
    return items.dropDuplicates([key])


def conform_orders(headers: DataFrame) -> DataFrame:
    """Current orders with parsed dates.

    The latest version per order_id; order and ship dates parsed strictly as
    ``YYYY-MM-DD`` (anything else is NULL); status as stored, 'Completed' only when the
    input has no status column at all.
    """
    status = F.col("status") if "status" in headers.columns else F.lit(OPTIONAL_COLUMNS["order_headers"]["status"])
    typed = headers.select(
        "order_id",
        "customer_id",
        iso_date("order_date").alias("order_date"),
        iso_date("ship_date").alias("ship_date"),
        status.cast("string").alias("status"),
        "loaded_at",
    )
    return latest_versions(typed)


def conform_order_lines(items: DataFrame) -> DataFrame:
    """Order lines, one per item_id, with decimal(5,4) discount and decimal(18,2) revenue.

    A missing discount column means no discount (0); a stored NULL stays NULL.
    """
    lines = items.dropDuplicates(["order_id", "item_id"])
    discount = fraction("discount") if "discount" in items.columns else F.lit(0).cast("decimal(5,4)")
    return lines.select(
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        discount.alias("discount"),
        cents("revenue").alias("revenue"),
        "loaded_at",
    )


@dataclass(frozen=True)
class Conformed:
    """The five tables the reports read: dimensions as landed, facts conformed."""

    regions: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(Conformed)]


def conform(raw: RawTables) -> Conformed:
    """Conform a bundle of raw tables; nothing is computed until an action."""
    return Conformed(
        regions=raw.regions,
        products=raw.products,
        customers=raw.customers,
        orders=conform_orders(raw.order_headers),
        order_items=conform_order_lines(raw.order_items),
    )


# DuckDB reference statements over the raw tables.
CONFORM_ORDERS_SQL = """
SELECT order_id, customer_id,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END
           AS order_date,
       CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ship_date, '%Y-%m-%d')::DATE END
           AS ship_date,
       status, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers) WHERE rn = 1
"""

CONFORM_ORDER_LINES_SQL = """
SELECT item_id, order_id, product_id, quantity, discount::DECIMAL(5,4) AS discount, revenue::DECIMAL(18,2) AS revenue,
       loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY item_id) AS rn FROM order_items) WHERE rn = 1
"""

DEDUPE_ORDER_LINES_SQL = """
SELECT item_id, order_id, product_id, quantity, discount, revenue, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY item_id) AS rn FROM order_items) WHERE rn = 1
"""

CURRENT_ORDER_VERSIONS_SQL = """
SELECT order_id, customer_id, order_date, ship_date, status, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers) WHERE rn = 1
"""
