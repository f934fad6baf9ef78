"""Product, category and discount reports.

Lines are summed per product (or per product and band) first; only those sums meet
the catalogue. A product sold on a tenth of all lines is combined map-side, and the
catalogue join sees one row per product instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import discount_band
from tillroll.functions.money import as_double, cents, rounded_ratio, share_pct, units
from tillroll.operators.ordering import sort_small
from tillroll.operators.conform import Conformed
from tillroll.plans.facts import CONFORMED_CTES_SQL, half_up_sql, product_catalogue


def product_line_totals(lines: DataFrame, *extra_keys) -> DataFrame:
    """Per product_id (and extra keys): lines, units, revenue, discount sum and count."""
    return lines.groupBy("product_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("discount").alias("discount_sum"),
        F.count("discount").alias("discount_lines"),
    )


def _mean_discount_pct(df: DataFrame) -> F.Column:
    # mean of discount fractions x 100, 1 place: sum in 1e-4 units / (count x 100)
    return rounded_ratio(units(F.col("discount_sum"), 4), F.col("discount_lines"), 1, scale_down=100)


def product_sales(t: Conformed) -> DataFrame:
    """Per sold product joined to the catalogue (inner)."""
    return product_line_totals(t.order_items).join(product_catalogue(t), "product_id", "inner")


def top_products(t: Conformed, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, with units and mean line discount.

    Ties are broken by product_id; lines of orders that never arrived still count,
    since orders are not read.
    """
    p = product_sales(t)
    return p.select(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        F.col("units").cast("long").alias("units_sold"),
        as_double("revenue").alias("total_revenue"),
        as_double(_mean_discount_pct(p)).alias("avg_discount_pct"),
    ).orderBy(F.desc_nulls_last("total_revenue"), "product_id").limit(n)


def category_revenue(t: Conformed) -> DataFrame:
    """Revenue, units and revenue share per category text as stored (case and spaces matter)."""
    c = product_sales(t).groupBy("category").agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    total = F.sum("revenue").over(Window.partitionBy())
    return c.select(
        "category",
        as_double("revenue").alias("total_revenue"),
        F.col("units").cast("long").alias("units_sold"),
        as_double(share_pct(F.col("revenue"), total)).alias("revenue_share_pct"),
    ).transform(sort_small, F.desc_nulls_last("total_revenue"), "category")


def subcategory_revenue(t: Conformed) -> DataFrame:
    """Revenue, units and lines per (category, sub_category)."""
    c = product_sales(t).groupBy("category", "sub_category").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("lines").alias("lines")
    )
    return c.select(
        "category",
        "sub_category",
        as_double("revenue").alias("total_revenue"),
        F.col("units").cast("long").alias("units_sold"),
        F.col("lines").cast("long").alias("line_items"),
    ).transform(sort_small, F.desc_nulls_last("total_revenue"), "category", "sub_category")


def discount_impact(t: Conformed) -> DataFrame:
    """Lines, revenue and mean revenue per unit for each discount band.

    The mean is unweighted over lines with a revenue and a non-zero quantity.
    """
    lines = t.order_items.withColumn("discount_band", discount_band("discount"))
    per_unit = F.when(F.col("quantity") != 0, F.col("revenue") / F.col("quantity"))
    b = lines.groupBy("discount_band").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.avg(per_unit).alias("per_unit"),
    )
    return b.select(
        "discount_band",
        F.col("lines").cast("long").alias("line_items"),
        as_double("revenue").alias("total_revenue"),
        as_double(F.round("per_unit", 2)).alias("avg_revenue_per_unit"),
    ).transform(sort_small, F.desc_nulls_last("total_revenue"), "discount_band")


def discount_band_by_category(t: Conformed) -> DataFrame:
    """Lines and revenue per discount band within each product category."""
    per_product = product_line_totals(t.order_items, discount_band("discount").alias("discount_band"))
    g = per_product.join(product_catalogue(t), "product_id", "inner").groupBy("category", "discount_band").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    return g.select(
        "category",
        "discount_band",
        F.col("lines").cast("long").alias("line_items"),
        as_double("revenue").alias("total_revenue"),
    ).transform(sort_small, "category", "discount_band")


def product_sales_summary(t: Conformed) -> DataFrame:
    """Sales figures for every catalogue product, unsold ones included (zeros, NULL mean discount)."""
    totals = product_line_totals(t.order_items)
    p = product_catalogue(t).join(totals, "product_id", "left")
    return p.select(
        "product_id",
        "product_name",
        "category",
        F.coalesce("lines", F.lit(0)).cast("long").alias("line_items"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units_sold"),
        as_double(F.coalesce("revenue", F.lit(0))).alias("total_revenue"),
        as_double(_mean_discount_pct(p)).alias("avg_discount_pct"),
    ).transform(sort_small, "product_id")


def top_products_by_category(t: Conformed, n: int = 3) -> DataFrame:
    """Products with revenue rank <= ``n`` inside their category text, ties included."""
    p = product_sales(t)
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue")))
    r = p.select("category", "product_id", "product_name", "revenue", rank.alias("category_rank")).where(
        F.col("category_rank") <= n
    )
    return r.select(
        "category",
        "product_id",
        "product_name",
        as_double("revenue").alias("total_revenue"),
        F.col("category_rank").cast("int").alias("category_rank"),
    ).transform(sort_small, "category", "category_rank", "product_id")


def unsold_products(t: Conformed, raw_items: DataFrame | None = None) -> DataFrame:
    """Catalogue products whose product_id appears on no order line (copies included)."""
    items = raw_items if raw_items is not None else t.order_items
    sold = items.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return t.products.join(sold, "product_id", "left_anti").select("product_id", "product_name", "category").transform(sort_small, 
        "product_id"
    )


def approx_top_products(t: Conformed, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines (NULL product ignored), with their line count.

    Counting is a map-side combined aggregation keyed by product, so its state is one
    counter per product per task; the counts it returns are exact, which is within any
    error the heavy-hitter report allows.
    """
    counts = t.order_items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    total = F.sum("line_count").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("line_count") * F.lit(1.0) >= F.col("_n") * F.lit(share))
        .select("product_id", F.col("line_count").cast("long").alias("line_count"))
        .transform(sort_small, F.desc("line_count"), "product_id")
    )


def product_pair_counts(t: Conformed) -> DataFrame:
    """For each pair of distinct products bought on one order, the number of such orders.

    Each order is first reduced to its distinct products, so an order contributes at
    most one row per product; the pairs of an order are therefore bounded by the
    square of the catalogue size, however many lines the order has.
    """
    current = t.orders.select("order_id")
    basket = (
        t.order_items.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
        .join(current, "order_id", "left_semi")
    )
    a = basket.select("order_id", F.col("product_id").alias("product_a"))
    b = basket.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("long").alias("orders_together"))


PRICE_SCALE = "decimal(12,6)"


def priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with catalogue unit_price (decimal cents) and the exactly rounded priced revenue.

    ``priced_revenue = unit_price x quantity x (1 - discount)`` with a NULL discount as
    0, rounded half away from zero to cents; NULL for an unknown or NULL product. A discount
    or a result that is out of range fails.
    """
    catalogue = products.select("product_id", cents("unit_price").alias("unit_price"))
    j = lines.join(catalogue, "product_id", "left")
    d = F.coalesce(F.col("discount").cast(PRICE_SCALE), F.lit(0).cast(PRICE_SCALE))
    gross = F.col("unit_price") * F.col("quantity").cast("decimal(20,0)") * (F.lit(1).cast("decimal(1,0)") - d)
    return j.withColumn("priced_revenue", F.round(gross, 2).cast("decimal(18,2)"))


def price_order_lines(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line (one per item_id) priced from the catalogue; other columns as stored."""
    lines = raw_items.dropDuplicates(["item_id"]).select("item_id", "order_id", "product_id", "quantity", "discount")
    p = priced_lines(lines, products)
    return p.select("item_id", "order_id", "product_id", "quantity", "discount", "unit_price", "priced_revenue")


def revenue_mismatch_lines(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with a known product and a revenue that differs, in cents, from the priced revenue."""
    lines = raw_items.dropDuplicates(["item_id"]).where(F.col("revenue").isNotNull())
    p = priced_lines(lines, products).where(F.col("unit_price").isNotNull())
    stored = cents("revenue")
    return p.where(stored != F.col("priced_revenue")).select(
        "item_id",
        "product_id",
        stored.alias("revenue"),
        "priced_revenue",
        (stored - F.col("priced_revenue")).cast("decimal(18,2)").alias("difference"),
    )


# DuckDB reference statements over the raw tables.
TOP_PRODUCTS_SQL = CONFORMED_CTES_SQL + f"""
SELECT p.product_id, p.product_name, p.category, p.sub_category,
       sum(l.quantity)::BIGINT AS units_sold, sum(l.revenue)::DOUBLE AS total_revenue,
       {half_up_sql("sum(l.discount) * 10000", "count(l.discount)", 1, scale_down=100)} AS avg_discount_pct
FROM lines_c l JOIN products p ON l.product_id = p.product_id
GROUP BY ALL ORDER BY total_revenue DESC NULLS LAST, p.product_id LIMIT 10
"""

CATEGORY_REVENUE_SQL = CONFORMED_CTES_SQL + f"""
, c AS (SELECT p.category, sum(l.revenue) AS rev, sum(l.quantity) AS units
        FROM lines_c l JOIN products p ON l.product_id = p.product_id GROUP BY p.category)
SELECT category, rev::DOUBLE AS total_revenue, units::BIGINT AS units_sold,
       {half_up_sql("rev * 100", "sum(rev) OVER () * 100", 1, scale_up=100)} AS revenue_share_pct
FROM c ORDER BY total_revenue DESC NULLS LAST, category
"""

SUBCATEGORY_REVENUE_SQL = CONFORMED_CTES_SQL + """
SELECT p.category, p.sub_category, sum(l.revenue)::DOUBLE AS total_revenue,
       sum(l.quantity)::BIGINT AS units_sold, count(*)::BIGINT AS line_items
FROM lines_c l JOIN products p ON l.product_id = p.product_id
GROUP BY ALL ORDER BY total_revenue DESC NULLS LAST, 1, 2
"""

DISCOUNT_BAND_CASE_SQL = """CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.10 THEN '1–10%'
            WHEN discount <= 0.20 THEN '11–20%' ELSE '20%+' END"""

DISCOUNT_IMPACT_SQL = CONFORMED_CTES_SQL + f"""
SELECT {DISCOUNT_BAND_CASE_SQL} AS discount_band, count(*)::BIGINT AS line_items,
       sum(revenue)::DOUBLE AS total_revenue,
       round(avg(CASE WHEN quantity <> 0 THEN revenue::DOUBLE / quantity END), 2) AS avg_revenue_per_unit
FROM lines_c GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, 1
"""

DISCOUNT_BAND_BY_CATEGORY_SQL = CONFORMED_CTES_SQL + f"""
SELECT p.category, {DISCOUNT_BAND_CASE_SQL.replace("discount", "l.discount")} AS discount_band,
       count(*)::BIGINT AS line_items, sum(l.revenue)::DOUBLE AS total_revenue
FROM lines_c l JOIN products p ON l.product_id = p.product_id GROUP BY 1, 2 ORDER BY 1, 2
"""

PRODUCT_SALES_SUMMARY_SQL = CONFORMED_CTES_SQL + f"""
, s AS (SELECT product_id, count(*) AS n, sum(quantity) AS units, sum(revenue) AS rev,
               sum(discount) AS dsum, count(discount) AS dn FROM lines_c GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, coalesce(s.n, 0)::BIGINT AS line_items,
       coalesce(s.units, 0)::BIGINT AS units_sold, coalesce(s.rev, 0)::DOUBLE AS total_revenue,
       {half_up_sql("s.dsum * 10000", "s.dn", 1, scale_down=100)} AS avg_discount_pct
FROM products p LEFT JOIN s ON p.product_id = s.product_id ORDER BY p.product_id
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = CONFORMED_CTES_SQL + """
, s AS (SELECT p.category, p.product_id, p.product_name, sum(l.revenue) AS rev
        FROM lines_c l JOIN products p ON l.product_id = p.product_id GROUP BY ALL)
SELECT category, product_id, product_name, rev::DOUBLE AS total_revenue, category_rank::INTEGER AS category_rank
FROM (SELECT *, rank() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST) AS category_rank FROM s)
WHERE category_rank <= 3 ORDER BY 1, 5, 2
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, category FROM products
WHERE product_id NOT IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL) ORDER BY 1
"""

APPROX_TOP_PRODUCTS_SQL = CONFORMED_CTES_SQL + """
, c AS (SELECT product_id, count(*) AS line_count FROM lines_c WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, line_count::BIGINT AS line_count FROM c
WHERE line_count >= 0.01 * (SELECT sum(line_count) FROM c) ORDER BY 2 DESC, 1
"""

PRODUCT_PAIR_COUNTS_SQL = CONFORMED_CTES_SQL + """
, b AS (SELECT DISTINCT l.order_id, l.product_id FROM lines_c l JOIN orders_c o ON l.order_id = o.order_id
        WHERE l.product_id IS NOT NULL)
SELECT a.product_id AS product_a, b2.product_id AS product_b, count(*)::BIGINT AS orders_together
FROM b a JOIN b b2 ON a.order_id = b2.order_id AND a.product_id < b2.product_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

PRICE_ORDER_LINES_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id) AS rn FROM order_items) WHERE rn = 1)
SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.discount,
       p.unit_price::DECIMAL(18,2) AS unit_price,
       round(p.unit_price::DECIMAL(18,2) * l.quantity * (1 - coalesce(l.discount::DECIMAL(12,6), 0)), 2)::DECIMAL(18,2)
           AS priced_revenue
FROM l LEFT JOIN products p ON l.product_id = p.product_id
"""

REVENUE_MISMATCH_LINES_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id) AS rn FROM order_items) WHERE rn = 1),
q AS (SELECT l.item_id, l.product_id, l.revenue::DECIMAL(18,2) AS revenue,
             round(p.unit_price::DECIMAL(18,2) * l.quantity * (1 - coalesce(l.discount::DECIMAL(12,6), 0)), 2)::DECIMAL(18,2)
                 AS priced_revenue
      FROM l JOIN products p ON l.product_id = p.product_id WHERE l.revenue IS NOT NULL)
SELECT item_id, product_id, revenue, priced_revenue, (revenue - priced_revenue)::DECIMAL(18,2) AS difference
FROM q WHERE revenue <> priced_revenue
"""
