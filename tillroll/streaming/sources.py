"""Streaming reads of landing folders with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import RAW_SCHEMAS
from tillroll.sources.tables import file_signature, table_path


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    if file_signature(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_identity(spark: SparkSession, folder: str, name: str) -> str:
    """What a stream's progress belongs to: a landing folder, or one version of a single file."""
    path = table_path(spark, folder, name)
    return str(file_signature(spark, path) or path)


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw table ``name`` from ``folder`` (new files are picked up as they land)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, table_path(spark, folder, name)))
