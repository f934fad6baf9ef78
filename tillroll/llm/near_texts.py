"""Near-duplicate documents by min-max hashing.

Every permutation of a document's shingles gives two signature values, its minimum and
its maximum, so half the hash evaluations fill a signature. Bands of equal signature
values bring documents together; links count only after both whole shingle sets were
compared. A group of copies is never expanded into pairs:

* documents with the same shingle set form one node,
* in each band bucket every node is compared with one member, another one per bucket,
* members that stay apart from it are compared, in blocks, with all members of their
  bucket, and one link is kept for each component that they join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.components import components
from tillroll.llm.scratch import Scratch
from tillroll.llm.words import mix, slices, text_bytes, windows, words

PERMUTATIONS = 70
BAND_ROWS = 5
#: A pair goes on to the exact comparison if its signatures agree in this share less
#: SLACK; SLACK is over four standard errors of the estimate at 140 values.
SLACK = 0.15
BLOCK = 512
SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch binary"


def shingle_sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all rows, sorted within each row, and the row offsets.

    A text of fewer than ``size`` words has all its words as one shingle.
    """
    data, offsets = text_bytes(text)
    found = words(data, offsets, fold_case=True)
    at, hashed = windows(found, size)
    row = found.row[at]
    per_row = np.bincount(found.row, minlength=len(text))
    parts = [(row, hashed)]
    for n in range(1, size):
        short = np.flatnonzero(per_row == n)
        if len(short):
            at, whole = windows(found, n)
            own = np.isin(found.row[at], short)
            parts.append((found.row[at][own], whole[own]))
    if len(parts) > 1:
        row, hashed = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(row, kind="stable")
        row, hashed = row[order], hashed[order]
    ends = np.searchsorted(row, np.arange(len(text) + 1))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        hashed[a:b].sort()
    fresh = np.ones(len(hashed), bool)
    fresh[1:] = (hashed[1:] != hashed[:-1]) | (row[1:] != row[:-1])
    return hashed[fresh], np.searchsorted(row[fresh], np.arange(len(text) + 1))


def signatures(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minima, then maxima, of the permuted hashes: one column for each non-empty set."""
    factors = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((2 * PERMUTATIONS, len(starts)), np.uint64)
    for k, factor in enumerate(factors):
        permuted = sets * factor
        np.minimum.reduceat(permuted, starts, out=out[k])
        np.maximum.reduceat(permuted, starts, out=out[PERMUTATIONS + k])
    return out


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketches(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                ids, text = batch.column(0)[i:j], batch.column(1)[i:j]
                sets, ends = shingle_sets(text, size)
                counts = np.diff(ends)
                full = np.flatnonzero(counts)
                if not len(full):
                    yield _sketch_batch(ids, counts, np.zeros((2, len(ids)), np.int64), np.zeros((len(ids), 0), np.uint64), np.zeros((len(ids), 0), np.uint8))
                    continue
                starts = ends[:-1][full]
                values = signatures(sets, starts)
                rows = values[:len(values) // BAND_ROWS * BAND_ROWS].reshape(-1, BAND_ROWS, len(full))
                keys = np.arange(1, len(rows) + 1, dtype=np.uint64)[:, None] * np.ones(len(full), np.uint64)
                for r in range(BAND_ROWS):
                    keys = mix(keys + rows[:, r])
                bands = np.zeros((len(ids), len(rows)), np.uint64)
                bands[full] = keys.T
                sketch = np.zeros((len(ids), len(values)), np.uint8)
                sketch[full] = (mix(values) & np.uint64(255)).astype(np.uint8).T
                digest = np.zeros((2, len(ids)), np.int64)
                for k, salt in enumerate((0x51, 0xA7)):
                    digest[k, full] = np.add.reduceat(mix(sets + np.uint64(salt)), starts).view(np.int64)
                yield _sketch_batch(ids, counts, digest, bands, sketch)

    return run


def _sketch_batch(ids: pa.Array, counts: np.ndarray, digest: np.ndarray, bands: np.ndarray, sketch: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(ids) + 1) * bands.shape[1]
    columns = [ids, pa.array(counts.astype(np.int64)), pa.array(digest[0]), pa.array(digest[1]),
               _lists(bands.reshape(-1), offsets), pa.array([x.tobytes() for x in sketch], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                sets, ends = shingle_sets(batch.column(1)[i:j], size)
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], _lists(sets, ends)], ["node", "shingles"])

    return run


def _agreement(similarity: float) -> Callable[..., Column]:
    """Whether two sketches agree often enough for the exact comparison."""

    @arrow_udf("boolean")
    def close(a: pa.Array, b: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (a, b))
        return pa.array((left == right).mean(axis=1) >= similarity - SLACK)

    return close


def _joining(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between strays and members of one block whose components differ."""

    def run(block: pa.Table) -> pa.Table:
        stray, node, component = (np.asarray(block[name]) for name in ("stray", "node", "component"))
        sets = block["shingles"].combine_chunks()
        size = np.diff(np.asarray(sets.offsets))
        _, code = np.unique(np.asarray(sets.flatten()), return_inverse=True)
        ends = np.cumsum(size)
        members = np.flatnonzero(~stray)
        inside = np.repeat(~stray, size)
        member_codes = code[inside]
        starts = np.cumsum(size[members]) - size[members]
        known = np.zeros(len(code) + 1, np.int32)
        found = [np.zeros((2, 0), np.int64)]
        for i in np.flatnonzero(stray) if len(members) else ():
            own = code[ends[i] - size[i]:ends[i]]
            known[own] = 1
            common = np.add.reduceat(known[member_codes], starts)
            known[own] = 0
            near = (100 * common >= percent * (size[i] + size[members] - common)) & (component[members] != component[i])
            # One link to each other component is enough to join it.
            _, first = np.unique(component[members][near], return_index=True)
            other = node[members][near][first]
            found.append(np.stack([np.minimum(node[i], other), np.maximum(node[i], other)]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The class of near-duplicates of every document.

    Two documents are linked if their sets of distinct ``shingle_words``-word shingles
    have an intersection of at least ``percent`` hundredths of their union. Reads the
    columns ``doc_id`` and ``text`` and ignores all others. Returns, for each input row,
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable by links)
    and ``kept`` (whether that is the row's own).

    A null or empty text has no shingle and is linked with nothing. A row without doc_id
    is linked with nothing, has a null component and is kept. Rows that share a doc_id
    count as one document.
    """
    scratch = Scratch(spark, "near-texts")
    docs = docs.select("doc_id", "text")
    rows = scratch.save(docs.mapInArrow(_sketches(shingle_words), SKETCH_SCHEMA), "sketches")
    known = rows.where("n_shingles > 0 and doc_id is not null")
    sets = ["set_a", "set_b"]
    copies = scratch.save(known.groupBy(sets).agg(F.min("doc_id").alias("node"), F.count("*").alias("n")).where("n > 1").drop("n"), "copies")
    nodes = scratch.save(known.join(copies, sets, "left").withColumn("node", F.coalesce("node", "doc_id")).select("doc_id", "node"), "nodes")
    firsts = known.join(copies, sets, "left").where("node is null or node = doc_id").select(
        F.col("doc_id").alias("node"), "n_shingles", "sketch", "bands")

    banded = firsts.select("node", F.explode("bands").alias("band"))
    # Another order of the nodes in each bucket, so that a large group has many hubs.
    turned = F.col("node").bitwiseXOR(F.col("band"))
    shared = scratch.save(banded.groupBy("band").agg(F.min(turned).alias("low"), F.max(turned).alias("high"), F.count("*").alias("n"))
                          .where("low <> high").select("band", F.col("low").bitwiseXOR(F.col("band")).alias("hub"), "n"), "buckets")
    members = scratch.save(banded.join(shared, "band"), "members")
    pairs = members.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).where("a <> b").distinct()

    wanted = scratch.save(members.select("node").distinct(), "wanted")
    sketches = scratch.save(firsts.select("node", "n_shingles", "sketch").join(wanted, "node", "left_semi"), "signatures")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(wanted, "node", "left_semi")
    full = scratch.save(texts.mapInArrow(_sets(shingle_words), "node bigint, shingles array<bigint>"), "sets")

    links = _confirmed(scratch, _likely(pairs, sketches, percent), full, percent)
    found = components(scratch, links)
    second = scratch.save(_strays(scratch, members, found, full, percent), "joining")
    if not second.isEmpty():
        found = components(scratch, links.union(second))

    own = nodes.join(found, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component")).groupBy("doc_id").agg(
        F.min("component").alias("component_id"))
    result = rows.select("doc_id", "n_shingles").join(scratch.save(own, "classes"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose set sizes and sketches allow the similarity asked for."""
    left = sketches.select(F.col("node").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("x"))
    right = sketches.select(F.col("node").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("y"))
    sized = pairs.join(left, "a").join(right, "b").where(100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
    return sized.where(_agreement(percent / 100)("x", "y")).select("a", "b")


def _confirmed(scratch: Scratch, pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    left = full.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = full.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    pairs = scratch.save(pairs, "pairs")
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("x", "y"))
    return scratch.save(both.select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("total"))
                        .where(f"100 * common >= {percent} * (total - common)").select("a", "b"), "confirmed")


def _strays(scratch: Scratch, members: DataFrame, found: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between components that share a bucket of three or more nodes.

    A stray is a member outside its hub's component. The strays and the members of a
    bucket are dealt to blocks of about ``BLOCK``, and each block of strays meets each
    block of members.
    """
    own = found.select("node", "component")
    hubs = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    placed = members.where("n > 2").join(own, "node", "left").join(hubs, "hub", "left").select(
        "band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), "node", F.coalesce("component", "node").alias("component"),
        F.expr("coalesce(component, node) <> coalesce(hub_component, hub)").alias("stray"))
    placed = scratch.save(placed, "placed")
    mixed = scratch.save(placed.where("stray").groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("stray_blocks")), "mixed")
    met = placed.join(mixed, "band").join(full, "node")
    deal = lambda blocks: F.pmod(F.xxhash64("node"), blocks).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = ["band", "block", "stray_block", "node", "component", "shingles", "stray"]
    member = met.withColumns({"block": deal("blocks"), "stray": F.lit(False)}).withColumn("stray_block", each("stray_blocks")).select(columns)
    stray = met.where("stray").withColumn("stray_block", deal("stray_blocks")).withColumn("block", each("blocks")).select(columns)
    return member.union(stray).groupBy("band", "block", "stray_block").applyInArrow(_joining(percent), "a bigint, b bigint").distinct()
