"""Near-duplicate embeddings by sorted projection passes.

Each pass concatenates the signs of random projections to one hash, sorts the vectors of
a label by it and compares every vector with the next few in that order. What all vectors
of a label have in common is subtracted first, as it would make most signs equal. A label
gets as many passes as its size and the spread of its vectors need for near copies to be
neighbours in one of them, but for a share of ``MISSED``. Neighbours of
any pass are united at a cosine well below the one asked for; inside those loose groups
all vectors meet, in blocks, and only pairs at the full cosine become links. So links
are counted exactly however many vectors a group has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import acos, ceil, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.scratch import Scratch
from tillroll.llm.words import mix

LEAST_PASSES = 16
#: Expected share of near copies that are neighbours in no pass.
MISSED = 0.001
HASH_BITS = 48
WINDOW = 24
LOOSER = 0.03
BLOCK = 256
SEED = 20
SUMS_HELD = 4096


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to every usable vector a digest of its values."""
    for batch in batches:
        out: dict[str, list] = {name: [] for name in ("vec_id", "label", "vector", "digest_a", "digest_b")}
        for vec_id, vector, label in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if vec_id is None or label is None or not vector or None in vector:
                continue
            x = np.asarray(vector, np.float64) + 0.0
            length = np.abs(x).max()
            if not np.isfinite(length) or not length:
                continue
            places = mix(x.view(np.uint64) + np.arange(len(x), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            out["vec_id"].append(vec_id)
            out["label"].append(label)
            out["vector"].append(x.tobytes())
            out["digest_a"].append(places.sum().view(np.int64))
            out["digest_b"].append(mix(places).sum().view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["vec_id"], pa.int64()), pa.array(out["label"], batch.column(2).type), pa.array(out["vector"], pa.binary()),
             pa.array(out["digest_a"], pa.int64()), pa.array(out["digest_b"], pa.int64())], list(out))


def _units(vectors: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def passes_needed(rows: int, shared: float, cosine: float) -> int:
    """Passes for ``rows`` vectors whose mean cosine is ``shared``, so that near copies meet in one."""
    if shared >= cosine - LOOSER or rows <= WINDOW:
        # Any two neighbours are united.
        return LEAST_PASSES
    same_sign = 1 - acos(max(-1.0, 1 - (1 - cosine) / (1 - shared))) / pi
    meet = same_sign ** log2(rows / WINDOW)
    return max(LEAST_PASSES, ceil(log(MISSED) / log1p(-meet)))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the unit vectors of each label and length, a few times per partition at most."""
    sums: dict[tuple, list] = {}
    kind = None

    def held() -> pa.RecordBatch:
        columns = [pa.array([label for label, _ in sums], kind), pa.array([size for _, size in sums], pa.int32()),
                   pa.array([n for n, _ in sums.values()], pa.int64()), pa.array([x.tobytes() for _, x in sums.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["label", "size", "n", "total"])

    for batch in batches:
        kind = batch.column(0).type
        places: dict[tuple, list[int]] = {}
        vectors = batch.column(1).to_pylist()
        for i, (label, x) in enumerate(zip(batch.column(0).to_pylist(), vectors)):
            places.setdefault((label, len(x)), []).append(i)
        for key, at in places.items():
            n, total = sums.get(key, (0, 0.0))
            sums[key] = [n + len(at), total + _units([vectors[i] for i in at]).sum(axis=0)]
            if len(sums) >= SUMS_HELD:
                yield held()
                sums.clear()
    if sums:
        yield held()


def _centred(cosine: float) -> Callable[[pa.Table], pa.Table]:
    """The mean unit vector of a label and the number of passes for it."""

    def run(rows: pa.Table) -> pa.Table:
        n = int(np.asarray(rows["n"]).sum())
        mean = np.frombuffer(b"".join(rows["total"].to_pylist()), np.float64).reshape(len(rows), -1).sum(axis=0) / n
        return rows.slice(0, 1).select(["label", "size"]).append_column("mean", pa.array([mean.tobytes()], pa.binary())).append_column(
            "passes", pa.array([passes_needed(n, float(mean @ mean), cosine)], pa.int32()))

    return run


@lru_cache(256)
def _planes(size: int, k: int) -> np.ndarray:
    return np.random.default_rng((SEED, k)).standard_normal((size, HASH_BITS))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every vector, one for each pass of its label."""
    bits = 1 << np.arange(HASH_BITS - 1, -1, -1)
    for batch in batches:
        vectors, means, passes = batch.column("vector").to_pylist(), batch.column("mean").to_pylist(), np.asarray(batch.column("passes"))
        hashes = np.zeros((len(batch), int(passes.max(initial=0))), np.int64)
        for size in {len(x) for x in vectors}:
            at = np.array([i for i, x in enumerate(vectors) if len(x) == size])
            x = _units([vectors[i] for i in at]) - np.frombuffer(b"".join(means[i] for i in at), np.float64).reshape(len(at), -1)
            for k in range(int(passes[at].max())):
                on = passes[at] > k
                hashes[at[on], k] = (x[on] @ _planes(x.shape[1], k) > 0) @ bits
        offsets = pa.array(np.concatenate(([0], np.cumsum(passes))).astype(np.int32))
        listed = pa.ListArray.from_arrays(offsets, pa.array(hashes[np.arange(hashes.shape[1]) < passes[:, None]]))
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("label"), batch.column("vector"), listed], ["node", "label", "vector", "hashes"])


def smallest_reached(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each id the smallest one that the links (positions a, b) reach."""
    best = ids.copy()
    while True:
        before = best.copy()
        low = np.minimum(best[a], best[b])
        np.minimum.at(best, a, low)
        np.minimum.at(best, b, low)
        if (best == before).all():
            return best


def _neighbours(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Within sorted rows, each vector's link to the smallest one that near neighbours reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if last is None else pa.concat_tables([last, pa.Table.from_batches([batch])])
            last = rows.slice(max(0, len(rows) - WINDOW))
            node = np.asarray(rows["node"])
            group = np.asarray(rows["sorted_set"])
            found = [np.zeros((2, 0), np.int64)]
            for size in {len(x) for x in rows["vector"].to_pylist()}:
                at = np.array([i for i, x in enumerate(rows["vector"].to_pylist()) if len(x) == size])
                x = _units(rows["vector"].take(pa.array(at)).to_pylist())
                for k in range(1, min(WINDOW, len(at) - 1) + 1):
                    near = np.flatnonzero((group[at[k:]] == group[at[:-k]]) & ((x[k:] * x[:-k]).sum(axis=1) >= cosine))
                    found.append(np.stack([at[near], at[near + k]]))
            a, b = np.concatenate(found, axis=1)
            root = smallest_reached(node, a, b)
            moved = root != node
            yield pa.RecordBatch.from_arrays([pa.array(node[moved], pa.int64()), pa.array(root[moved], pa.int64())], ["a", "b"])

    return run


def _linked(cosine: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Within one pair of blocks, each vector's number of links and the smallest one reached."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        node, copies, side = (np.asarray(rows[name]) for name in ("node", "copies", "block"))
        x = _units(rows["vector"].to_pylist())
        near = x @ x.T >= cosine
        np.fill_diagonal(near, False)
        if key[1].as_py() != key[2].as_py():
            near &= side[:, None] != side[None, :]
        root = smallest_reached(node, *np.nonzero(near))
        return pa.table({"node": pa.array(node, pa.int64()), "linked": pa.array(near @ copies, pa.int64()), "root": pa.array(root, pa.int64())})

    return run


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """The class of near-duplicates of every vector among those with its label.

    Reads ``vec_id``, ``embedding`` and ``label`` and ignores other columns. Returns, for
    each input row, ``vec_id``, ``n_links`` (other vectors with the same label and at
    least this cosine), ``component_id`` (smallest vec_id reachable by links) and ``kept``
    (whether that is the row's own).

    A vector that is null, empty, zero or has a null or non-finite component, or whose
    label is null, is linked with nothing. A row without vec_id has a null component and
    is kept. Rows that share a vec_id count as one vector; vectors of different length
    are never linked.
    """
    scratch = Scratch(spark, "near-vectors")
    given = vectors.select("vec_id", "embedding", "label")
    kind = dict(given.dtypes)["label"]
    rows = scratch.save(given.mapInArrow(_usable, f"vec_id bigint, label {kind}, vector binary, digest_a bigint, digest_b bigint"), "usable")
    same = ["label", "digest_a", "digest_b"]
    groups = scratch.save(rows.groupBy(same).agg(F.min("vec_id").alias("node"), F.countDistinct("vec_id").alias("copies")), "copies")
    placed = scratch.save(rows.join(groups, same).select("vec_id", "node", "copies", "label", "vector"), "placed")
    firsts = scratch.save(placed.where("vec_id = node").dropDuplicates(["node", "label", "vector"]), "firsts")

    sums = firsts.select("label", "vector").mapInArrow(_summed, f"label {kind}, size int, n bigint, total binary")
    means = scratch.save(sums.groupBy("label", "size").applyInArrow(_centred(cosine), f"label {kind}, size int, mean binary, passes int"), "means")
    hashed = firsts.withColumn("size", F.length("vector")).join(means, ["label", "size"]).select("node", "label", "vector", "mean", "passes").mapInArrow(
        _hashed, f"node bigint, label {kind}, vector binary, hashes array<bigint>")

    sorted_set = F.xxhash64("pass", "label")
    passes = hashed.select("node", "label", "vector", F.posexplode("hashes").alias("pass", "hash")).select(
        sorted_set.alias("sorted_set"), "hash", "node", "vector")
    order = ["sorted_set", "hash", "node"]
    near = passes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(cosine - LOOSER), "a bigint, b bigint")
    loose = components(scratch, near)

    sizes = scratch.save(loose.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "sizes")
    inside = firsts.join(loose, "node").join(sizes, "component").select(
        F.xxhash64("component", "label", F.length("vector")).alias("loose_set"), "node", "copies", "vector", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    met = inside.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "loose_set", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "copies", "vector", "block")
    linked = scratch.save(met.groupBy("loose_set", "low", "high").applyInArrow(_linked(cosine), "node bigint, linked bigint, root bigint"), "linked")

    classes = components(scratch, linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("linked").alias("linked"))
    per_node = scratch.save(counts.join(classes, "node", "left"), "classes")
    own = placed.select("vec_id", "node", "copies").join(per_node, "node", "left").groupBy("vec_id").agg(
        F.max(F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.min(F.coalesce("component", "node")).alias("component_id"))
    result = given.select("vec_id").join(scratch.save(own, "own"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
