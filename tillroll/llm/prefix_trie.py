"""A prefix tree of conversations, built as a burst trie.

Every node stands for a distinct sequence of first turns. Conversations lie in containers
under the tree's heads. A container with too many of them becomes a head itself and is burst
by the next turn, so that a common opening never lands in one task. The containers that are
left are dealt over shards, sorted by turns and swept into nodes, each in one pass.

Turns are compared by two 64-bit hashes of role and text, and equal conversations are
counted once before the tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch

#: Conversations in a container before it is burst.
CONTAINER = 512
#: Turns by which a container is burst at once.
LEVELS = 8
NODES_AT_ONCE = 20_000

KEY = "struct<a:bigint,b:bigint>"
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
SWEPT = f"{NODE}, above array<{KEY}>"
_SWEPT_TYPES = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))]
_SWEPT_NAMES = [field.split()[0] for field in NODE.split(", ")] + ["above"]
NOBODY = sha256(b"").hexdigest()


def _key(*values: Column | str) -> Column:
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id and ``steps``: hashes and length of each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.struct(_key(role, text).alias("turn"), F.char_length(text).cast("long").alias("points"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", step.alias("step"))))
    found = turns.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("steps"))
    everyone = conversations.select("conv_id").where("conv_id is not null").distinct()
    steps = F.transform("steps", lambda x: x["step"])
    return everyone.join(found, "conv_id", "left").select("conv_id", F.coalesce(steps, F.expr("cast(array() as array<struct<turn:" + KEY + ",points:bigint>>)")).alias("steps"))


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest conv_id, the number and the digest of each run of equal keys."""
    key, first, count, digest = None, None, 0, None

    def closed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["conv_id", "n", "ends"])

    for batch in batches:
        done = []
        for a, b, conv in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (a, b) != key:
                if key:
                    done.append((first, count, digest.hexdigest()))
                key, first, count, digest = (a, b), conv, 0, sha256()
            digest.update(f",{conv}".encode() if count else str(conv).encode())
            count += 1
        yield closed(done)
    if key:
        yield closed([(first, count, digest.hexdigest())])


class _Container:
    """The nodes of one container; conversations are added in the order of their turns."""

    def __init__(self, key: tuple, at: int, above: list) -> None:
        self.key, self.at, self.above = key, at, above
        self.nodes: list[list] = []
        self.path: list[int] = []
        self.turns: list[tuple] = []

    def add(self, conv: int, n: int, ends: str, turns: list[tuple], points: list[int]) -> None:
        """``turns`` and ``points`` start with the container's own last turn."""
        shared = 0
        while shared < len(self.path) and shared < len(turns) and turns[shared] == self.turns[shared]:
            shared += 1
        del self.path[shared:]
        for i in range(shared, len(turns)):
            parent = self.path[-1] if self.path else None
            self.path.append(len(self.nodes))
            # conv_id, parent, conversations, children, leaves, saved, ends, depth, points
            self.nodes.append([conv, parent, 0, 0, 0, 0, NOBODY, self.at + i, points[i]])
        self.turns = turns
        last = self.nodes[self.path[-1]]
        last[0], last[2], last[6] = min(last[0], conv), n, ends

    def rows(self) -> list[tuple]:
        for node in reversed(self.nodes):
            conv, parent, n, children, leaves, _, _, _, points = node
            node[4] = leaves or 1
            node[5] += (n - 1) * points
            if parent is not None:
                up = self.nodes[parent]
                up[0], up[2], up[3], up[4], up[5] = min(up[0], conv), up[2] + n, up[3] + 1, up[4] + node[4], up[5] + node[5]
        return [(conv, depth, None if parent is None else self.nodes[parent][0], n, children, leaves, saved, ends, self.above if parent is None else None)
                for conv, parent, n, children, leaves, saved, ends, depth, _ in self.nodes]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all containers of a shard, whose rows come sorted by container and turns."""
    current, rows = None, []

    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), _SWEPT_TYPES)], _SWEPT_NAMES)

    for batch in batches:
        steps = batch.column("steps")
        ends, (turn, points) = steps.offsets.to_pylist(), (steps.values.field(i) for i in range(2))
        turns, points = list(zip(turn.field(0).to_pylist(), turn.field(1).to_pylist())), points.to_pylist()
        keys = zip(*(batch.column("key").field(i).to_pylist() for i in range(2)))
        facts = zip(keys, *(batch.column(name).to_pylist() for name in ("at", "conv_id", "n", "ends")))
        for i, (key, at, conv, n, digest) in enumerate(facts):
            if current is None or key != current.key:
                rows += current.rows() if current else []
                if len(rows) >= NODES_AT_ONCE:
                    yield flushed()
                    rows = []
                current = _Container(key, at, batch.column("above")[i].as_py())
            own = slice(ends[i] + at - 1, ends[i + 1])
            current.add(conv, n, digest, turns[own], points[own])
    if current:
        rows += current.rows()
        yield flushed()


def _burst(scratch: Scratch, paths: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Burst containers until none is too large.

    Returns the heads, the conversations left in containers, and those that end at a head.
    """
    root = _key(F.lit(0))
    heads = [scratch.save(paths.groupBy(root.alias("key")).agg(F.lit(0).cast("long").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"),
                                                              F.lit(0).cast("long").alias("points"), F.expr(f"cast(array() as array<{KEY}>)").alias("above")), "heads")]
    open_ = paths.select("*", F.lit(0).alias("at"), root.alias("key"), F.array(root).alias("above"))
    held, ended = [], []
    while not open_.isEmpty():
        keys = [F.col("key")]
        for i in range(1, LEVELS + 1):
            turn = F.get("steps", F.col("at") + F.lit(i - 1))["turn"]
            keys.append(F.when(turn.isNotNull(), _key(keys[-1], turn)))
            open_ = open_.withColumn(f"key{i}", keys[-1])
            keys[-1] = F.col(f"key{i}")
        reached = F.filter(F.array(*keys[1:]), lambda k: k.isNotNull())
        open_ = scratch.save(open_.drop("next").withColumn("next", reached).drop(*(f"key{i}" for i in range(1, LEVELS + 1))), "open")

        each = open_.select("conv_id", "n", "steps", "at", "above", "next", F.posexplode("next").alias("i", "k"))
        points = F.get("steps", F.col("at") + F.col("i"))["points"]
        above = F.concat("above", F.slice("next", F.lit(1), F.col("i")))
        size = each.groupBy(F.col("k").alias("key")).agg(
            F.first(F.col("at") + F.col("i") + 1).cast("long").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"),
            F.first(points).alias("points"), F.first(above).alias("above"), F.count("*").alias("paths"))
        large = scratch.save(size.where(F.col("paths") > CONTAINER).drop("paths"), "heads")
        heads.append(large)

        passed = each.select("conv_id", F.col("k").alias("key")).join(large.select("key"), "key").groupBy("conv_id").agg(F.count("*").cast("int").alias("passed"))
        moved = open_.join(passed, "conv_id", "left").withColumn("passed", F.coalesce("passed", F.lit(0)))
        above = F.concat("above", F.slice("next", F.lit(1), F.col("passed")))
        last = F.col("passed") == F.size("next")
        ends_here = last & (F.size("steps") == F.col("at") + F.col("passed"))
        moved = scratch.save(moved.select(
            "conv_id", "n", "ends", "steps", above.alias("above"), ends_here.alias("ended"), (last & ~ends_here).alias("open"),
            F.when(last, F.element_at(above, -1)).otherwise(F.get("next", F.col("passed"))).alias("key"),
            (F.col("at") + F.col("passed") + F.when(last, 0).otherwise(1)).alias("at")), "moved")
        held.append(moved.where("not ended and not open"))
        ended.append(moved.where("ended"))
        open_ = moved.where("open").drop("ended", "open")
    if not held:
        return heads[0], open_, open_
    return reduce(DataFrame.union, heads), reduce(DataFrame.union, held), reduce(DataFrame.union, ended)


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node of the prefix tree, the root included.

    ``turns`` (conv_id, turn, role, text) holds the turns, ordered within a conversation by
    ``turn``, null first, and by content where that is equal. ``conversations`` (conv_id)
    names all of them, also those without turns. A null role or text counts as empty; rows
    without conv_id are left out; without conversations there is no node, not even a root.

    conv_id: the smallest conversation that starts with the node's turns. depth: how many
    turns those are. parent_conv_id: conv_id of the node above. n_convs, n_children, n_leaves:
    conversations below, nodes right below, childless nodes below or at the node.
    saved_tokens: code points that storing each node's last turn once saves, over the node
    and all below. ends_sha256: digest of the ids of conversations that end at the node.

    The turns of one conversation are gathered as numbers, never as texts. Ids of equal
    conversations pass through one task as a stream, since a digest can't be split.
    """
    scratch = Scratch(spark, "prefix-trie")
    sequences = scratch.save(_sequences(turns, conversations), "sequences")
    members = sequences.select(_key("steps").alias("key"), "conv_id").select("key.a", "key.b", "conv_id")
    copies = members.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_copies, "conv_id bigint, n bigint, ends string")
    paths = scratch.save(copies.join(sequences, "conv_id"), "paths")

    heads, held, ended = _burst(scratch, paths)
    shards = held.select("key", "at", "conv_id", "n", "ends", "above", "steps").repartition("key").sortWithinPartitions("key", "steps")
    swept = scratch.save(shards.mapInArrow(_sweep, SWEPT), "nodes")

    tops = swept.where("above is not null")
    own = heads.select("above", F.lit(0).cast("long").alias("n_leaves"), ((F.col("n") - 1) * F.col("points")).alias("saved_tokens"))
    below = tops.select("above", "n_leaves", "saved_tokens").union(own)
    parts = below.select(F.posexplode("above").alias("i", "key"), F.size("above").alias("size"), "n_leaves", "saved_tokens")
    sums = parts.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"), F.count_if(F.col("i") == F.col("size") - 1).alias("n_children"))
    names = heads.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = ended.select("key", F.col("ends").alias("ends_sha256"))
    saved = F.coalesce("saved", F.lit(0)) + (F.col("n") - 1) * F.col("points")
    upper = heads.join(sums, "key", "left").join(ends, "key", "left").withColumn("parent", F.try_element_at("above", F.lit(-1))).join(names, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", F.col("n").alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        # Only a root without any turns below it is childless here.
        F.greatest(F.coalesce("n_leaves", F.lit(0)), F.lit(1)).alias("n_leaves"), saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"))
    joined = tops.drop("parent_conv_id").withColumn("parent", F.element_at("above", -1)).join(names, "parent").select(upper.columns)
    return swept.where("above is null").select(upper.columns).union(joined).union(upper)
