"""Typed reads of the raw tables.

Every table is read against its declared schema. For Parquet the file's own footer
schema is checked against the declaration, so a missing column or a column of another
type fails loudly instead of turning into NULLs, and only the declared columns are
exposed. Other formats are read with the declared schema directly.
"""

from __future__ import annotations

import os
from collections.abc import Container
from dataclasses import dataclass, fields
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.schemas import OPTIONAL_COLUMNS, RAW_SCHEMAS, RAW_TABLES


class SchemaMismatch(ValueError):
    """A landed table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class RawTables:
    """The five raw tables as landed: copies and versions included."""

    regions: DataFrame
    products: DataFrame
    customers: DataFrame
    order_headers: DataFrame
    order_items: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def table_path(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``folder``: ``name.parquet``, or else the folder ``name``."""
    candidate = os.path.join(folder, f"{name}.{fmt}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(candidate)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return candidate if exists else os.path.join(folder, name)


def check_schema(name: str, found: StructType, declared: StructType, optional: Container[str] = ()) -> StructType:
    """Return the declared schema restricted to present optional columns, or raise."""
    found_types = {f.name: f.dataType for f in found.fields}
    keep = []
    for field in declared.fields:
        if field.name not in found_types:
            if field.name in optional:
                continue
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found_types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        keep.append(field)
    return StructType(keep)


# Schemas already checked, by (path, modification time, length) of a single-file table.
_checked_files: dict[tuple, StructType] = {}


def file_signature(spark: SparkSession, path: str) -> tuple | None:
    """(path, modification time, length) of a single file, None for a folder or a glob."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    if not status.isFile():
        return None
    return (str(status.getPath()), status.getModificationTime(), status.getLen())


def check_every_file(table: DataFrame, name: str) -> None:
    """Raise if one of the table's files lacks a column, which would read as NULL there.

    Counts values by file and looks at the schema of those files only that have a column
    without any.
    """
    values = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(*(F.count(c).alias(c) for c in table.columns))
    for row in values.where(reduce(or_, (F.col(c) == 0 for c in table.columns))).select("file").toLocalIterator():
        check_schema(name, table.sparkSession.read.parquet(unquote(row.file)).schema, RAW_SCHEMAS[name])


def read_strictly(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw Parquet table; every declared column must be in every file, with its type."""
    path = table_path(spark, folder, name)
    check_schema(name, spark.read.option("mergeSchema", True).parquet(path).schema, RAW_SCHEMAS[name])
    table = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    if file_signature(spark, path) is None:
        check_every_file(table, name)
    return table


def with_defaults(table: DataFrame, name: str) -> DataFrame:
    """The table with all declared columns; optional ones that it lacks hold their default."""
    absent = {c: value for c, value in OPTIONAL_COLUMNS.get(name, {}).items() if c not in table.columns}
    declared = RAW_SCHEMAS[name]
    filled = table.withColumns({c: F.lit(value).cast(declared[c].dataType) for c, value in absent.items()})
    return filled.select(declared.names) if absent else table


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema after checking the stored one.

    The stored schema of an unchanged single file is checked once per process; tables
    kept as folders are checked on every read. An absent optional column gets its default.
    """
    path = table_path(spark, folder, name, fmt)
    declared = RAW_SCHEMAS[name]
    if fmt == "parquet":
        signature = file_signature(spark, path)
        key = (name, signature) if signature else None
        if key not in _checked_files:
            stored = spark.read.parquet(path).schema
            checked = check_schema(name, stored, declared, OPTIONAL_COLUMNS.get(name, {}))
            if key is None:
                return with_defaults(spark.read.schema(checked).parquet(path), name)
            _checked_files[key] = checked
        declared = _checked_files[key]
    return with_defaults(spark.read.schema(declared).format(fmt).load(path), name)


def read_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawTables:
    """Read all five raw tables from ``folder``."""
    return RawTables(*(read_table(spark, folder, name, fmt) for name in RAW_TABLES))
