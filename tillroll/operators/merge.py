"""Upserting order versions into a current-orders table laid out by ranges of the key.

An upsert reads only the ranges that the batch touches, merges them with it (the latest
version wins, so an older one never replaces a newer one) and adds a version of the table in
which those ranges are new. Order ids rise over time, so a small recent batch touches few
ranges. Applying the same batch again yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.conform import latest_versions
from tillroll.sources.table_log import TableLog, fitting_width, key_range

#: Rows that a range should have when a table is first written.
ROWS_IN_RANGE = 4_000_000


def merge_versions(existing: DataFrame, batch: DataFrame, key: str = "order_id", version: str = "loaded_at") -> DataFrame:
    """One row per key over both inputs, the latest version winning, with an ``action`` column.

    ``existing`` holds one row per key; ``batch`` may hold several versions and copies.
    action is 'inserted' (key only in the batch), 'updated' (in both) or 'unchanged'
    (only in the existing table).
    """
    columns = existing.columns
    incoming = latest_versions(batch.select(*columns), key, version)
    e = existing.select(*columns).alias("e")
    b = incoming.alias("b")
    j = e.join(b, F.col(f"e.{key}") == F.col(f"b.{key}"), "full_outer")
    take_batch = F.col(f"e.{key}").isNull() | (
        F.col(f"b.{key}").isNotNull() & (F.coalesce(F.col(f"b.{version}") >= F.col(f"e.{version}"), F.lit(False)))
    )
    action = (
        F.when(F.col(f"e.{key}").isNull(), F.lit("inserted"))
        .when(F.col(f"b.{key}").isNull(), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    picked = [F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in columns]
    return j.select(*picked, action.alias("action"))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def upsert(spark: SparkSession, target: str, batch: DataFrame, key: str = "order_id", version: str = "loaded_at",
           rows_in_range: int = ROWS_IN_RANGE) -> DataFrame:
    """Merge ``batch`` into the table at ``target``; return the rows of all touched ranges with action."""
    log = TableLog(spark, target)
    before = log.newest()
    width = before.width if before and before.width else fitting_width(batch, key, rows_in_range)
    merged_schema = merge_versions(batch, batch, key, version).schema
    if width is None:
        if before is None:
            log.add(None, batch.schema, {})
        return spark.createDataFrame([], merged_schema)
    # No more ranges than the table has, however many rows the batch holds.
    touched = {row[0] for row in batch.select(key_range(key, width)).distinct().collect()}
    existing = log.read(before, touched) if before else batch.limit(0)
    # The files keep the action too; readers of the table don't see that column.
    parts = log.write_ranges(merge_versions(existing, batch, key, version), key, width)
    log.add(before, existing.schema, {**(before.parts if before else {}), **parts}, width)
    return spark.read.schema(merged_schema).parquet(*(f"{log.folder}/{part}" for part in parts.values()))


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of the upserted table."""
    return TableLog(spark, target).read()


# DuckDB reference statement: the orders table loaded before 2025-07-01 merged with the later rows.
MERGE_ORDER_UPDATES_SQL = """
WITH e AS (SELECT DISTINCT order_id FROM order_headers WHERE loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
b AS (SELECT DISTINCT order_id FROM order_headers WHERE loaded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
                       FROM order_headers) WHERE rn = 1)
SELECT cur.order_id, customer_id, order_date, ship_date, status, loaded_at,
       CASE WHEN e.order_id IS NULL THEN 'inserted' WHEN b.order_id IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM cur LEFT JOIN e ON cur.order_id = e.order_id LEFT JOIN b ON cur.order_id = b.order_id
"""
