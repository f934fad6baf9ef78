"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch

JUMPS = 2


def components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (a, b); component is the smallest node reached.

    Each round hooks every node to its smallest neighbour, follows those hooks a few
    steps and replaces the links by links between the nodes reached. Only minima over
    a node's links are aggregated, with partial sums before the shuffle, and joins read
    saved tables on both sides, so that adaptive execution splits a node with very many
    links. The number of rounds grows with the logarithm of the longest path.
    """
    labels = None
    links = scratch.save(links.select("a", "b").where("a <> b").distinct(), "links")
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        hooks = scratch.save(ends.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "hooks")
        for _ in range(JUMPS):
            onward = hooks.select(F.col("node").alias("root"), F.col("root").alias("next")).where("root <> next")
            jumped = hooks.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            hooks, old = scratch.save(jumped, "hooks"), hooks
            scratch.release(old)
        left = hooks.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = hooks.select(F.col("node").alias("b"), F.col("root").alias("y"))
        contracted = links.join(left, "a").join(right, "b").where("x <> y")
        rest = scratch.save(contracted.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if labels is None:
            labels = hooks
        else:
            moved = labels.join(hooks.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
            labels, old = scratch.save(moved.select("node", F.coalesce("next", "root").alias("root")), "labels"), labels
            scratch.release(old, hooks)
        scratch.release(links)
        links = rest
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.select("node", F.col("root").alias("component"))
