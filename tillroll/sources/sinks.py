"""Reports as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def plain_numbers(df: DataFrame) -> DataFrame:
    """Doubles as plain decimal text (never exponent notation): 1 place for ``*_pct``, else 2."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            places = 1 if field.name.endswith("_pct") else 2
            cols.append(F.col(field.name).cast(f"decimal(38,{places})").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """One CSV output with a header row, UTF-8, quotes doubled inside quoted fields; overwrites."""
    out = plain_numbers(df)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back a CSV written by :func:`write_csv` (all columns as text)."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
