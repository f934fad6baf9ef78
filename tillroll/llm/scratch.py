"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import checkpoint_dir


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


class Scratch:
    """Writes intermediate tables as Parquet below ``spark.checkpoint.dir``.

    A saved table cuts the lineage: a lost executor costs its running tasks, never the
    steps before. ``release`` deletes tables of this object once nothing reads them.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self._paths: dict[int, str] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        self._keep = getattr(self, "_keep", []) + [saved]
        return saved

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that this object saved and that no later result reads."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
