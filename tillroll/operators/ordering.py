"""Ordering of final results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sort_small(df: DataFrame, *cols) -> DataFrame:
    """Sort a result that is small by construction (one row per month, region, band, product...).

    The finished rows are moved to one task and sorted there, which skips the sampling
    pass of a range-partitioned global sort and leaves the aggregation before it parallel.
    Use ``orderBy`` for results that grow with the data.
    """
    return df.repartition(1).sortWithinPartitions(*cols)
