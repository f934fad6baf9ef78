"""Revenue reports from order lines that arrive as a stream.

The stream keeps one thing: totals per order. Copies of an item_id are dropped in
streaming state, without a watermark, so late lines still count; each micro-batch writes
its totals to a partition of its own, so a replayed batch replaces what it wrote before.
A report joins all totals with the current orders when it is built. A line whose order
header lands later is therefore counted as soon as the header is there, even if no
further line arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import month_label
from tillroll.functions.money import as_double, cents, money_ratio, share_pct
from tillroll.operators.conform import Conformed
from tillroll.operators.merge import table_exists
from tillroll.plans.facts import customer_regions

TOTALS_SCHEMA = "order_id bigint, revenue decimal(28,2), revenue_lines bigint"


def start_order_totals(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add the totals per order of every micro-batch of new lines to the table ``target``."""
    fresh = lines.dropDuplicates(["item_id"]).select("order_id", cents("revenue").alias("revenue"))

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("order_id").agg(F.sum("revenue").alias("revenue"), F.count("revenue").alias("revenue_lines"))
        (
            totals.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(target)
        )

    writer = fresh.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def order_totals(spark: SparkSession, target: str) -> DataFrame:
    """Revenue and priced lines of every order over all micro-batches so far."""
    if not table_exists(spark, target):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    stored = spark.read.schema(TOTALS_SCHEMA).parquet(target)
    return stored.groupBy("order_id").agg(F.sum("revenue").alias("revenue"), F.sum("revenue_lines").alias("revenue_lines"))


def monthly_revenue(totals: DataFrame, t: Conformed) -> DataFrame:
    """The monthly revenue report from totals per order."""
    months = t.orders.select("order_id", month_label("order_date").alias("month")).join(totals, "order_id").groupBy("month").agg(
        F.sum("revenue").alias("revenue"), F.sum("revenue_lines").alias("revenue_lines"), F.count("*").alias("orders")
    )
    return months.select(
        "month",
        as_double("revenue").alias("total_revenue"),
        F.col("orders").cast("long").alias("total_orders"),
        as_double(money_ratio(F.col("revenue"), F.col("revenue_lines"))).alias("avg_order_value"),
    )


def regional_sales(totals: DataFrame, t: Conformed) -> DataFrame:
    """The regional sales report from totals per order; summed by customer before the customer join."""
    customers = t.orders.select("order_id", "customer_id").join(totals, "order_id").groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("orders")
    )
    regions = customers.join(customer_regions(t), "customer_id").groupBy("region_id", "region_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.count("*").alias("customers")
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return regions.select(
        "region_name",
        F.col("orders").cast("long").alias("total_orders"),
        F.col("customers").cast("long").alias("unique_customers"),
        as_double("revenue").alias("total_revenue"),
        as_double(share_pct(F.col("revenue"), total)).alias("revenue_share_pct"),
    )


def stored(report: DataFrame, target: str) -> DataFrame:
    """Replace the results table ``target`` with ``report`` and read it back."""
    report.write.mode("overwrite").parquet(target)
    return report.sparkSession.read.schema(report.schema).parquet(target)
