"""Near-duplicate texts and vectors against comparisons of all pairs."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.near_texts import near_duplicates
from tillroll.llm.near_vectors import near_vectors
from tillroll.llm.scratch import Scratch

DOCS = "doc_id bigint, text string, kept string, n_shingles int"


def roots(ids, links):
    """Smallest id reachable from each id."""
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def expected_classes(rows, size):
    sets = {i: shingles(t, size) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), root) for i, root in roots(sets, links).items()}


def made_up_texts():
    """Invented texts: a family of edited copies, exact copies and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = rng.choices(vocabulary, k=120)
    texts = []
    for k in range(60):
        words = list(base)
        for _ in range(k % 12):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(3, 80))) for _ in range(40)]
    texts += [texts[0]] * 5 + [texts[70].upper(), None, "", "  \n\t ", "one", "ONE", "one two", "é" * 5000, "x y z", "x y  z\n"]
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize("size", [2, 5])
def test_text_classes_equal_all_pairs(spark, size):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark, docs, size).collect()}
    assert got == expected_classes(rows, size)


def test_texts_without_id_or_with_a_repeated_row(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (2, text), (None, None)], "doc_id bigint, text string")
    got = sorted(near_duplicates(spark, docs).select("doc_id", "component_id", "kept").collect(), key=str)
    assert [tuple(r) for r in got] == [(2, 2, True), (4, 2, False), (4, 2, False), (None, None, True), (None, None, True)]


def test_no_texts(spark):
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + rng.standard_normal(16) * (0.05 + 0.05 * (i % 3))).tolist(), i % 2) for i in range(240)]
    rows += [(900, rows[0][1], 0), (901, rows[0][1], 1), (902, None, 0), (903, [0.0] * 16, 0), (904, [1.0, None], 0), (905, [float("nan")] * 16, 0),
             (906, rows[2][1], None), (907, [], 0), (908, [3.0, 4.0], 0), (909, [6.0, 8.0], 0), (910, [float("inf"), 1.0], 0)]
    usable = {i: (np.array(v, float), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, (x, s) in usable.items() for b, (y, t) in usable.items()
             if a < b and s == t and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98]
    root = roots([i for i, _, _ in rows], links)
    want = {i: (sum(i in pair for pair in links), root[i], root[i] == i) for i in root}
    vectors = spark.createDataFrame([(*r, 7) for r in rows], "vec_id bigint, embedding array<double>, label int, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark, vectors).collect()}
    assert got == want
    assert len(links) > 500


def test_near_copies_are_found_among_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    n, pairs, size = 20_000, 2_000, 64
    x = unit(np.sqrt(0.85) * unit(np.ones((1, size))) + np.sqrt(0.15) * unit(rng.standard_normal((n, size))))
    aside = rng.standard_normal((pairs, size))
    aside = unit(aside - (aside * x[:pairs]).sum(axis=1, keepdims=True) * x[:pairs])
    x = np.concatenate([x, 0.985 * x[:pairs] + np.sqrt(1 - 0.985**2) * aside])
    vectors = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id bigint, embedding array<double>, label int")
    found = near_vectors(spark, vectors).where(f"vec_id >= {n} and n_links > 0").count()
    assert found >= 0.997 * pairs


def test_no_vectors(spark):
    assert near_vectors(spark, spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).collect() == []


def test_sample_documents_equal_all_pairs(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark, docs, 2).collect()}
    assert got == expected_classes([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 2)


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 400)] + [(20, 21), (21, 22), (22, 20), (5, 5)]
    frame = spark.createDataFrame(links, "a bigint, b bigint").withColumn("c", F.lit(1))
    got = {r.node: r.component for r in components(Scratch(spark, "test"), frame).collect()}
    want = roots({x for a, b in links for x in (a, b) if a != b}, [(a, b) for a, b in links if a != b])
    assert got == want
