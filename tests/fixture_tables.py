"""A small hand-made shop used by the tests, built as raw tables.

Three regions, five customers (one without region or segment), four products (two
sharing a name, one never sold), seven orders (one without lines, one cancelled, one
re-delivered later with a new status, one exact copy) and eight line rows (one
re-delivered copy, a NULL discount, band edges at 0, 0.05, 0.10, 0.20, 0.25 and 1.0).
All names, addresses and figures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.sources.tables import RawTables

LOADED = dt.datetime(2025, 2, 1, 12, 0, 0)
LATER = dt.datetime(2025, 3, 1, 12, 0, 0)

REGIONS = [(1, "North"), (2, "South"), (3, "East")]

CUSTOMERS = [
    (1, "C1", "c1@example.com", 1, "Consumer"),
    (2, "C2", None, 2, "Corporate"),
    (3, "C3", None, 1, "Corporate"),
    (4, "C4", None, None, None),
    (5, "C5", None, 2, "Consumer"),
]

PRODUCTS = [
    (1, "Widget", "Technology", "Accessories", 100.00),
    (2, "Widget", "Furniture", "Chairs", 50.00),
    (3, "Pad", "Office Supplies", "Paper", 10.00),
    (4, "Unsold", "Technology", "Storage", 5.00),
]

ORDER_HEADERS = [
    (1, 1, "2024-01-15", "2024-01-17", "Completed", LOADED),
    (2, 2, "2024-01-31", "2024-02-03", "Completed", LOADED),
    (3, 3, "2024-02-29", "2024-03-01", "Completed", LOADED),
    (3, 3, "2024-02-29", "2024-03-01", "Cancelled", LATER),
    (4, 4, "2024-04-01", "2024-04-08", "Completed", LOADED),
    (5, 1, "2024-12-31", "2025-01-04", "Completed", LOADED),
    (5, 1, "2024-12-31", "2025-01-04", "Completed", LOADED),
    (6, 2, "2025-01-02", "2025-01-08", "Completed", LOADED),
    (7, 3, "2025-01-10", "2025-01-12", "Completed", LOADED),
]

ORDER_ITEMS = [
    (1, 1, 1, 1, 0.00, 100.00, LOADED),
    (2, 1, 2, 2, 0.10, 90.00, LOADED),
    (3, 2, 1, 2, 0.05, 190.00, LOADED),
    (3, 2, 1, 2, 0.05, 190.00, LOADED),
    (4, 3, 3, 10, 0.20, 80.00, LOADED),
    (5, 4, 2, 4, 0.25, 150.00, LOADED),
    (6, 5, 3, 1, 1.00, 0.00, LOADED),
    (7, 7, 3, 2, None, 20.00, LOADED),
]


def raw_tables(spark: SparkSession, **overrides) -> RawTables:
    """The fixture as raw tables; keyword arguments replace a table's rows."""
    rows = {
        "regions": REGIONS,
        "products": PRODUCTS,
        "customers": CUSTOMERS,
        "order_headers": ORDER_HEADERS,
        "order_items": ORDER_ITEMS,
    }
    rows.update(overrides)
    return RawTables(*(spark.createDataFrame(rows[name], RAW_SCHEMAS[name]) for name in
                       ("regions", "products", "customers", "order_headers", "order_items")))
