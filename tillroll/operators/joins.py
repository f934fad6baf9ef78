"""Joins of facts to dimension tables.

They carry no broadcast hint. Spark broadcasts a side only when its size estimate, an
upper bound derived from file sizes, is under ``spark.sql.autoBroadcastJoinThreshold``;
beyond it the join is a sort-merge join, and adaptive execution re-plans from the actual
shuffle sizes and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a fact to a dimension, leaving the broadcast decision to Spark's size check."""
    return fact.join(dim, on=on, how=how)
