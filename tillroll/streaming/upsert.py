"""Streaming upsert of order versions into the current-orders table.

Each micro-batch is merged into the bucketed Parquet table (latest version wins), so
arrival order and batch boundaries do not matter, and replaying a batch after a
failure rewrites the same rows. Progress lives in the checkpoint folder; a restart
resumes with the first unprocessed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import merge


def start_order_upsert(spark: SparkSession, versions: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start merging the stream of order versions into ``target``."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merge.upsert(batch.sparkSession, target, batch)

    writer = versions.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
