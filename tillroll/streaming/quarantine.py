"""Validating order lines as they stream in.

Copies of an already seen item_id are dropped in streaming state. Each micro-batch
appends passing lines to the clean table and failing lines, one row per reason, to
the quarantine table. Both are written into a ``batch_id`` partition with dynamic
overwrite, so a batch replayed after a failure replaces its own output instead of
appending it twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.quality import line_checks, split_checked


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_line_quarantine(lines: DataFrame, products: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Route streamed lines to ``target/clean`` and ``target/quarantine``."""
    checked = line_checks(lines, None, products)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch reads a fixed set of files, so both writes see the same rows.
        clean, bad = split_checked(batch, "item_id")
        _write_partition(clean, os.path.join(target, "clean"), batch_id)
        _write_partition(bad, os.path.join(target, "quarantine"), batch_id)

    writer = checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
