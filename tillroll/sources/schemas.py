"""Declared schemas of the raw tables as they land, and of the conformed tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CENTS = DecimalType(18, 2)
FRACTION = DecimalType(5, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "regions": _schema(("region_id", LongType()), ("region_name", StringType())),
    "products": _schema(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("sub_category", StringType()),
        ("unit_price", DoubleType()),
    ),
    "customers": _schema(
        ("customer_id", LongType()),
        ("customer_name", StringType()),
        ("email", StringType()),
        ("region_id", LongType()),
        ("segment", StringType()),
    ),
    "order_headers": _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("order_date", StringType()),
        ("ship_date", StringType()),
        ("status", StringType()),
        ("loaded_at", TimestampType()),
    ),
    "order_items": _schema(
        ("item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", LongType()),
        ("discount", DoubleType()),
        ("revenue", DoubleType()),
        ("loaded_at", TimestampType()),
    ),
}

# Raw table names in load order (dimensions first).
RAW_TABLES = ("regions", "products", "customers", "order_headers", "order_items")

# Columns a table may omit, and the value that every row then has.
OPTIONAL_COLUMNS = {"order_headers": {"status": "Completed"}, "order_items": {"discount": 0}}

CONFORMED_SCHEMAS: dict[str, StructType] = {
    "regions": RAW_SCHEMAS["regions"],
    "products": RAW_SCHEMAS["products"],
    "customers": RAW_SCHEMAS["customers"],
    "orders": _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("order_date", DateType()),
        ("ship_date", DateType()),
        ("status", StringType()),
        ("loaded_at", TimestampType()),
    ),
    "order_items": _schema(
        ("item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", LongType()),
        ("discount", FRACTION),
        ("revenue", CENTS),
        ("loaded_at", TimestampType()),
    ),
}
