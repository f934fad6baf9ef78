"""One wide row per order line, for BI tools and ad hoc questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.functions.money import cents
from tillroll.operators.conform import Conformed, conform
from tillroll.operators.joins import join_dimension
from tillroll.sources.tables import RawTables

COLUMNS = ("item_id", "order_id", "order_date", "order_month", "ship_date", "status", "customer_id", "customer_name", "segment", "region_name",
           "product_id", "product_name", "category", "sub_category", "unit_price", "quantity", "discount", "revenue")


def placed_customers(t: Conformed | RawTables) -> DataFrame:
    """customer_id, customer_name, segment, region_name; an unknown region is NULL."""
    customers = t.customers.select("customer_id", "customer_name", "segment", "region_id")
    return join_dimension(customers, t.regions, "region_id", "left").select("customer_id", "customer_name", "segment", "region_name")


def priced_products(t: Conformed | RawTables) -> DataFrame:
    """The catalogue with prices in cents."""
    return t.products.select("product_id", "product_name", "category", "sub_category", cents("unit_price").alias("unit_price"))


def sales_mart(t: Conformed) -> DataFrame:
    """Every order line with its order, customer, region and product; what is unknown is NULL.

    Orders meet customers before they meet lines, so the widest join carries the lines once.
    """
    orders = t.orders.select("order_id", "order_date", month_label("order_date").alias("order_month"), "ship_date", "status", "customer_id")
    orders = join_dimension(orders, placed_customers(t), "customer_id", "left")
    lines = join_dimension(t.order_items.drop("loaded_at"), priced_products(t), "product_id", "left")
    return lines.join(orders, "order_id", "left").select(*COLUMNS)




# DuckDB reference statement over the raw tables.
SALES_MART_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM order_headers) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id) AS rn FROM order_items) WHERE rn = 1),
d AS (SELECT order_id, customer_id, status,
             CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
             CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ship_date, '%Y-%m-%d')::DATE END AS ship_date
      FROM o)
SELECT l.item_id, l.order_id, d.order_date, strftime(d.order_date, '%Y-%m') AS order_month, d.ship_date, d.status, d.customer_id, c.customer_name,
       c.segment, r.region_name, l.product_id, p.product_name, p.category, p.sub_category, p.unit_price::DECIMAL(18,2) AS unit_price, l.quantity,
       l.discount::DECIMAL(5,4) AS discount, l.revenue::DECIMAL(18,2) AS revenue
FROM l LEFT JOIN d ON l.order_id = d.order_id LEFT JOIN customers c ON d.customer_id = c.customer_id LEFT JOIN regions r ON c.region_id = r.region_id
LEFT JOIN products p ON l.product_id = p.product_id
"""
