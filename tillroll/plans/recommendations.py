"""Products for each customer that customers with similar purchases buy.

Every customer stands for a few of their products, their anchors: under each of several hash
functions the one with the smallest hash. Customers who share an anchor are more alike the
more of their purchases agree, and what they buy makes the anchor's list. A customer's score
for a product adds up the lists of their anchors. So the work grows with the purchases, not
with pairs of products within a customer or with customers times products.

Where the lists have too few products that the customer lacks, the most bought ones follow:
first of the same group, which is everything that purchases connect, then of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.conform import Conformed
from tillroll.session import checkpoint_dir

ANCHORS = 8
#: Products in an anchor's list.
LISTED = 50
POSITIONS = 10


def purchases(t: Conformed) -> DataFrame:
    """Distinct customer_id and product_id of order lines; both are in their tables."""
    lines = t.order_items.select("order_id", "product_id").join(t.products.select("product_id"), "product_id", "left_semi")
    bought = lines.join(t.orders.select("order_id", "customer_id"), "order_id").select("customer_id", "product_id").distinct()
    return bought.join(t.customers.select("customer_id"), "customer_id", "left_semi")


def product_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """product_id and ``product_group``, the smallest product that ``links`` (anchor, product_id) connect it to.

    Each round takes the smallest group among a product's neighbours and then that group's
    own group, so long chains need few rounds.
    """
    checkpoint_dir(spark)
    ends = links.select("anchor", "product_id").union(links.select("product_id", "anchor")).distinct().checkpoint()
    groups = ends.groupBy("anchor").agg(F.min("product_id").alias("near")).select(F.col("anchor").alias("product_id"), F.least("anchor", "near").alias("product_group"))
    while True:
        near = ends.join(groups, "product_id").groupBy("anchor").agg(F.min("product_group").alias("near"))
        joined = groups.join(near, F.col("product_id") == F.col("anchor")).select("product_id", "product_group", F.least("product_group", "near").alias("next"))
        onward = groups.select(F.col("product_id").alias("next"), F.col("product_group").alias("onward"))
        moved = joined.join(onward, "next").select("product_id", "product_group", F.least("next", "onward").alias("next")).checkpoint()
        groups = moved.select("product_id", F.col("next").alias("product_group"))
        if moved.where("product_group <> next").isEmpty():
            return groups


def _ranked(score: Column) -> Column:
    """The products of a group of rows, highest score first, then by id."""
    return F.transform(F.sort_array(F.collect_list(F.struct((-score).alias("score"), "product_id"))), lambda x: x["product_id"])


def product_recommendations(spark: SparkSession, t: Conformed) -> DataFrame:
    """Up to ten products for each customer that they haven't bought: customer_id, position, product_id.

    Customers without purchases get the products with the most buyers.
    """
    checkpoint_dir(spark)
    baskets = purchases(t).groupBy("customer_id").agg(
        F.collect_list("product_id").alias("bought"),
        F.array_distinct(F.array(*(F.min_by("product_id", F.xxhash64(F.lit(i), "product_id")) for i in range(ANCHORS)))).alias("anchors")).checkpoint()
    sold = baskets.select(F.explode("bought").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("buyers"))
    sold = t.products.select("product_id").join(sold, "product_id", "left").fillna(0, "buyers").checkpoint()

    # What customers buy besides an anchor. Products that everybody buys count for less.
    besides = baskets.select(F.explode("anchors").alias("anchor"), "bought").select("anchor", F.explode("bought").alias("product_id"))
    links = besides.groupBy("anchor", "product_id").agg(F.count("*").alias("together")).checkpoint()
    weighted = links.where("anchor <> product_id").join(sold, "product_id").select("anchor", "product_id", (F.col("together") / F.sqrt("buyers")).alias("weight"))
    best = Window.partitionBy("anchor").orderBy(F.desc("weight"), "product_id")
    lists = weighted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= LISTED).drop("place")
    scores = baskets.select("customer_id", F.explode("anchors").alias("anchor")).join(lists, "anchor").groupBy("customer_id", "product_id").agg(F.sum("weight").alias("score"))
    alike = scores.groupBy("customer_id").agg(_ranked(F.col("score")).alias("alike"))

    # A customer lacks ten of the first products of a list, or all that there are, if it is that much longer than any basket.
    enough = (baskets.agg(F.max(F.size("bought"))).first()[0] or 0) + POSITIONS
    groups = product_groups(spark, links)
    most = Window.orderBy(F.desc("buyers"), "product_id")
    everywhere = sold.withColumn("place", F.row_number().over(most)).where(F.col("place") <= enough).agg(_ranked(F.col("buyers"))).scalar()
    most = Window.partitionBy("product_group").orderBy(F.desc("buyers"), "product_id")
    nearby = sold.join(groups, "product_id").withColumn("place", F.row_number().over(most)).where(F.col("place") <= enough)
    nearby = nearby.groupBy("product_group").agg(_ranked(F.col("buyers")).alias("nearby"))

    known = baskets.withColumn("product_id", F.get("bought", F.lit(0))).join(groups, "product_id").join(nearby, "product_group").select("customer_id", "bought", "nearby")
    nothing = F.expr("cast(array() as array<bigint>)")
    mixed = F.concat(*(F.coalesce(x, nothing) for x in ("alike", "nearby")), everywhere)
    chosen = t.customers.select("customer_id").join(known, "customer_id", "left").join(alike, "customer_id", "left").select(
        "customer_id", F.slice(F.array_except(mixed, F.coalesce("bought", nothing)), 1, POSITIONS).alias("chosen"))
    return chosen.select("customer_id", F.posexplode("chosen").alias("place", "product_id")).select("customer_id", (F.col("place") + 1).alias("position"), "product_id")
