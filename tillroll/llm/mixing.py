"""Mixing sources to target weights by a budget that flows down a tree.

Each node of the tree (for example domain, language, source) passes its token budget to
its children in proportion to their weights. A child takes at most what its documents can
give; what it leaves goes to its siblings by weight, and only what all of them leave
stays with the parent's siblings. A leaf spends its budget on whole passes over its
documents and a prefix of one more, in an order that a seed decides. All of it is
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch, spare_name

KEY_BITS = 63
#: Each step looks at this many more bits of the order keys to find a leaf's cut.
STEP_BITS = 12
STEPS = 2
PREFIX = "mix_"


def _names(levels: Mapping[str, Column]) -> list[str]:
    return [PREFIX + name for name in levels]


def _places(levels: Mapping[str, Column]) -> list[Column]:
    return [F.coalesce(column.cast("string"), F.lit("")).alias(PREFIX + name) for name, column in levels.items()]


def _order_key(seed: int, epoch: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("long"), F.col("doc_id")), 64 - KEY_BITS)


def _shared_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """Give every child its part of ``budget``: by weight, at most its ``room``."""
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    by_need = family.orderBy((F.col("room") / F.col("weight")).asc_nulls_last(), *[c for c in children.columns if c.startswith(PREFIX)])
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    filled = children.withColumn("level", level).withColumn("full", F.expr("weight > 0 and level * weight >= room"))
    common = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    given = F.when(F.col("full"), F.col("room")).otherwise(F.coalesce(F.col("weight") * common, F.lit(0.0)))
    return filled.withColumn("given", F.greatest(F.lit(0.0), F.least("room", given))).drop("level", "full", "budget")


def leaf_budgets(supply: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], share: float, epochs: int) -> DataFrame:
    """``supply`` (tokens by leaf) with the budget of every leaf.

    ``weights`` gives the weight of a value at a level; a value it doesn't name has weight
    1. ``share`` is the budget of the whole tree as a part of all tokens.
    """
    names = _names(levels)
    rooms = supply.withColumn("room", F.col("tokens") * F.lit(float(epochs)))
    budget = rooms.agg(F.coalesce(F.sum("tokens") * F.lit(float(share)), F.lit(0.0)).alias("given"))
    for depth, (name, column) in enumerate(zip(levels, names)):
        children = rooms.groupBy(names[:depth + 1]).agg(F.sum("room").alias("room"))
        own = weights.get(name, {})
        weight = F.coalesce(*(F.when(F.col(column) == value, F.lit(float(w))) for value, w in own.items()), F.lit(1.0))
        above = budget.select(*names[:depth], F.col("given").alias("budget"))
        joined = children.join(above, names[:depth]) if depth else children.join(F.broadcast(above))
        budget = _shared_out(joined.withColumn("weight", weight), names[:depth])
    return supply.join(budget.select(*names, "given"), names)


def leaf_cuts(spark: SparkSession, docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
              tokens: Column, share: float, epochs: int, seed: int) -> DataFrame:
    """For each leaf its whole passes and the last order key of the pass after them.

    The cut is found from sums over ranges of the order key, each step within the range
    that the budget ends in. So a leaf with a third of all documents is summed in
    parallel, and only the few documents of its last range are looked at one by one.
    """
    names = _names(levels)
    scratch = Scratch(spark, "mixing")
    sized = scratch.save(docs.select(*_places(levels), "doc_id", tokens.cast("long").alias("tokens")), "sizes")
    supply = sized.groupBy(names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(supply, levels, weights, share, epochs)
    whole = F.when(F.col("tokens") > 0, F.least(F.lit(epochs), F.floor(F.col("given") / F.col("tokens") + F.lit(1e-9)))).otherwise(0).cast("int")
    cuts = budgets.withColumn("passes", whole).withColumn("left", F.greatest(F.lit(0.0), F.col("given") - F.col("passes") * F.col("tokens")))
    cuts = scratch.save(cuts.select(*names, "passes", F.when(F.col("passes") < epochs, F.floor("left")).otherwise(0).cast("long").alias("left"), F.lit(0).cast("long").alias("range")), "cuts")

    keyed = sized.join(cuts.select(*names, "passes"), names).select(*names, "tokens", _order_key(seed, F.col("passes")).alias("key"))
    for step in range(1, STEPS + 1):
        width = KEY_BITS - step * STEP_BITS
        inside = keyed.join(cuts.select(*names, "range"), names).where(F.shiftright("key", width + STEP_BITS) == F.col("range")) if step > 1 else keyed
        sums = inside.groupBy(*names, F.shiftright("key", width).alias("next")).agg(F.sum("tokens").alias("tokens"))
        through = F.sum("tokens").over(Window.partitionBy(*names).orderBy("next"))
        reached = sums.withColumn("through", through).join(cuts, names)
        # The first range that the budget doesn't cover whole; none if it covers all of them.
        first = reached.where("through > left").groupBy(names).agg(F.min(F.struct("next", (F.col("through") - F.col("tokens")).alias("spent"))).alias("cut"))
        whole_range = F.shiftleft(F.col("range") + 1, STEP_BITS)
        moved = cuts.join(first, names, "left").select(
            *names, "passes", (F.col("left") - F.coalesce("cut.spent", F.lit(0))).alias("left"), F.coalesce("cut.next", whole_range).alias("range"))
        cuts = scratch.save(moved, "cuts")
    width = KEY_BITS - STEPS * STEP_BITS
    last = keyed.join(cuts.select(*names, "range", "left"), names).where(F.shiftright("key", width) == F.col("range"))
    taken = last.withColumn("through", F.sum("tokens").over(Window.partitionBy(*names).orderBy("key"))).where("through <= left")
    ends = taken.groupBy(names).agg(F.max("key").alias("end"))
    return scratch.save(cuts.join(ends, names, "left").select(*names, "passes", F.coalesce("end", F.shiftleft("range", width) - 1).alias("end")), "cuts")


def mixed(spark: SparkSession, docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
          tokens: Column, share: float, epochs: int = 4, seed: int = 7) -> DataFrame:
    """The documents of the mixture, with the column ``epoch``: one row for each use.

    ``levels`` names the tree's levels from the root and gives each as an expression over
    ``docs``; a null is a value of its own. ``tokens`` is the size of a document; documents of
    size 0 or null go with their neighbours in the leaf's order. All columns of ``docs`` are
    passed on; if one is called ``epoch``, the number of the use is ``epoch_``. A leaf's prefix
    ends before the first document that would exceed its budget; documents with equal doc_id
    stand and fall together.
    """
    names = _names(levels)
    cuts = leaf_cuts(spark, docs, levels, weights, tokens, share, epochs, seed)
    joined = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", *_places(levels)).join(cuts, names)
    uses = F.col("passes") + F.when(_order_key(seed, F.col("passes")) <= F.col("end"), 1).otherwise(0)
    every = F.when(uses > 0, F.sequence(F.lit(0), uses - 1)).otherwise(F.array().cast("array<int>"))
    return joined.select("doc", F.explode(every).alias("use")).select("doc.*", F.col("use").alias(spare_name(docs, "epoch")))
