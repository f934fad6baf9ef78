"""The report statements in Spark SQL, over the conformed tables registered as views.

Analysts can run these, or their own SQL, after :func:`register_views`. The views are
the conformed tables (latest order versions, one line per item_id, parsed dates,
decimal money), so the statements need no cleaning of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.conform import Conformed

VIEW_NAMES = ("regions", "customers", "products", "orders", "order_items")

# Further views for reports: orders with their customer's place, the same with their line
# totals, product sales, and revenue by month. {p} is the view-name prefix.
SUMMARY_VIEWS = {
    "placed_orders": """
        SELECT order_id, order_date, ship_date, customer_id, customer_name, segment, region_id, region_name,
               named_customer IS NOT NULL AS has_customer, region_name IS NOT NULL AS has_region
        FROM {p}orders
        LEFT JOIN (SELECT *, customer_id AS named_customer FROM {p}customers) USING (customer_id)
        LEFT JOIN {p}regions USING (region_id)""",
    "sold_orders": """
        SELECT * FROM {p}placed_orders
        JOIN (SELECT order_id, sum(revenue) AS revenue, count(revenue) AS priced_lines FROM {p}order_items GROUP BY order_id)
        USING (order_id)""",
    "product_sales": """
        SELECT * FROM {p}products
        JOIN (SELECT product_id, sum(quantity) AS units_sold, sum(revenue) AS revenue,
                     sum(discount) AS discounts, count(discount) AS discounted
              FROM {p}order_items GROUP BY product_id)
        USING (product_id)""",
    "months": """
        SELECT date_format(order_date, 'yyyy-MM') AS month, sum(revenue) AS revenue, sum(priced_lines) AS priced_lines, count(*) AS orders
        FROM {p}sold_orders GROUP BY ALL""",
}


def register_views(t: Conformed, prefix: str = "") -> list[str]:
    """Register the conformed tables and the summary views; return their names."""
    frames = dict(t.items())
    for name in VIEW_NAMES:
        frames[name].createOrReplaceTempView(prefix + name)
    for name, statement in SUMMARY_VIEWS.items():
        t.orders.sparkSession.sql(statement.format(p=prefix)).createOrReplaceTempView(prefix + name)
    return [prefix + name for name in (*VIEW_NAMES, *SUMMARY_VIEWS)]


# Report statements; {p} is the view-name prefix.
REPORT_STATEMENTS = {
    "monthly_revenue": """
        SELECT month, revenue AS total_revenue, orders AS total_orders, round(try_divide(revenue, priced_lines), 2) AS avg_order_value
        FROM {p}months ORDER BY month NULLS FIRST""",
    "top_products": """
        SELECT product_id, product_name, category, sub_category, units_sold, revenue AS total_revenue,
               round(try_divide(100 * discounts, discounted), 1) AS avg_discount_pct
        FROM {p}product_sales ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10""",
    "regional_sales": """
        SELECT region_name, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers, sum(revenue) AS total_revenue,
               round(100 * sum(revenue) / (SELECT sum(revenue) FROM {p}sold_orders WHERE has_region), 1) AS revenue_share_pct
        FROM {p}sold_orders WHERE has_region GROUP BY region_id, region_name ORDER BY total_revenue DESC NULLS LAST, region_id""",
    "category_revenue": """
        SELECT category, sum(revenue) AS total_revenue, sum(units_sold) AS units_sold,
               round(100 * sum(revenue) / (SELECT sum(revenue) FROM {p}product_sales), 1) AS revenue_share_pct
        FROM {p}product_sales GROUP BY category ORDER BY total_revenue DESC NULLS LAST, category""",
    "segment_kpis": """
        SELECT segment, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers, sum(revenue) AS total_revenue,
               round(sum(revenue) / count(*), 2) AS avg_order_value
        FROM {p}sold_orders WHERE has_customer GROUP BY segment ORDER BY total_revenue DESC NULLS LAST""",
    "mom_growth": """
        SELECT now.month, now.revenue, now.before.revenue AS prev_revenue,
               round(try_divide(100 * (now.revenue - now.before.revenue), now.before.revenue), 1) AS mom_growth_pct
        FROM (SELECT month, revenue, lag(struct(revenue)) OVER (ORDER BY month NULLS FIRST) AS before FROM {p}months) AS now
        ORDER BY now.month NULLS FIRST""",
    "running_total": """
        SELECT month, revenue AS monthly_revenue, sum(revenue) OVER (ORDER BY month NULLS FIRST ROWS UNBOUNDED PRECEDING) AS running_total
        FROM {p}months ORDER BY month NULLS FIRST""",
    "region_product_rank": """
        FROM {p}order_items JOIN {p}placed_orders USING (order_id)
        |> WHERE has_region
        |> AGGREGATE sum(revenue) AS total_revenue GROUP BY region_id, region_name, product_id
        |> JOIN {p}products USING (product_id)
        |> SELECT region_name, product_name, category, total_revenue,
                  rank() OVER (PARTITION BY region_id ORDER BY total_revenue DESC NULLS LAST) AS region_rank
        |> ORDER BY region_name, region_rank""",
    "top_customers": """
        FROM {p}sold_orders
        |> WHERE has_region
        |> AGGREGATE sum(revenue) AS total_revenue, count(*) AS total_orders GROUP BY customer_id, customer_name, segment, region_name
        |> SELECT customer_id, customer_name, segment, region_name, total_revenue, total_orders,
                  rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank
        |> WHERE revenue_rank <= 10""",
    "discount_impact": """
        FROM {p}order_items
        |> EXTEND if(discount = 0, 'No Discount', if(discount <= 0.10, '1–10%', if(discount <= 0.20, '11–20%', '20%+'))) AS discount_band,
                  try_divide(revenue, quantity) AS per_unit
        |> AGGREGATE count(*) AS line_items, sum(revenue) AS total_revenue, round(avg(per_unit), 2) AS avg_revenue_per_unit GROUP BY discount_band
        |> ORDER BY total_revenue DESC NULLS LAST""",
    "quarterly_revenue": """
        SELECT date_format(order_date, 'yyyy') AS year, concat('Q', coalesce(quarter(order_date), 4)) AS quarter,
               sum(revenue) AS quarterly_revenue, count(*) AS total_orders
        FROM {p}sold_orders GROUP BY ALL ORDER BY year NULLS FIRST, quarter""",
    "shipping_days_by_region": """
        SELECT region_name, round(avg(datediff(ship_date, order_date)), 2) AS avg_days_to_ship, count(*) AS total_orders
        FROM {p}placed_orders WHERE has_region GROUP BY region_id, region_name ORDER BY avg_days_to_ship NULLS LAST, region_id""",
}


def run_statement(spark: SparkSession, name: str, prefix: str = "") -> DataFrame:
    """Run one report statement against views registered with ``prefix``."""
    return spark.sql(REPORT_STATEMENTS[name].format(p=prefix))


def statement_row_counts(spark: SparkSession, prefix: str = "") -> DataFrame:
    """(statement_name, row_count) for every report statement, computed by Spark."""
    parts = [
        run_statement(spark, name, prefix).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("statement_name"), F.col("row_count").cast("long")
        )
        for name in REPORT_STATEMENTS
    ]
    return reduce(DataFrame.unionByName, parts)


def _statement_counts_sql() -> str:
    from tillroll.plans import products, regions, revenue

    reference = {
        "monthly_revenue": revenue.MONTHLY_REVENUE_SQL,
        "top_products": products.TOP_PRODUCTS_SQL,
        "regional_sales": regions.REGIONAL_SALES_SQL,
        "category_revenue": products.CATEGORY_REVENUE_SQL,
        "segment_kpis": regions.SEGMENT_KPIS_SQL,
        "mom_growth": revenue.MOM_GROWTH_SQL,
        "running_total": revenue.RUNNING_TOTAL_SQL,
        "region_product_rank": regions.REGION_PRODUCT_RANK_SQL,
        "top_customers": regions.TOP_CUSTOMERS_SQL,
        "discount_impact": products.DISCOUNT_IMPACT_SQL,
        "quarterly_revenue": revenue.QUARTERLY_REVENUE_SQL,
        "shipping_days_by_region": regions.SHIPPING_DAYS_BY_REGION_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS statement_name, count(*)::BIGINT AS row_count FROM ({sql})" for name, sql in reference.items()
    )


# DuckDB reference statement: rows each report statement returns over the raw tables.
STATEMENT_ROW_COUNTS_SQL = _statement_counts_sql()
