"""Token files, sampled segmentations, source mixing and the whole pipeline."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import jobs, mixing, segmentations
from tillroll.llm.token_files import END_ID, WordEncoder, tokenized
from tillroll.llm.wavelet import WaveletMatrix

ODD_TEXTS = ["", " ", "  ", " a", "a ", "a  b", " \n a\n\nb \n c", "a\n b", "a  b", "it's 'll  we''ve 12 3", "ü 😀  é<|endoftext|> x", "a　 b", "x y\r\n z",
             "①ﬁ", "x" * 300, "日本語テキスト" * 30, "▁x ▁", "a\x00b", "<s> <0x41>",
             "end <|endoftext|> next", "<|endoftext|>", "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n c<|endoftext", None]


@pytest.mark.parametrize("size", [0, 1, 511, 513, 3000])
def test_wavelet_matrix_against_an_array(size):
    tokens = (np.random.default_rng(size).zipf(1.3, size) % 50_000).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(tokens).to_bytes())
    assert (matrix.tokens() == tokens).all() and matrix.count(49_999_999) == 0
    for i in range(0, size, 37):
        before = int((tokens[:i] == tokens[i]).sum())
        assert matrix[i] == tokens[i] and matrix.count(int(tokens[i]), i) == before and matrix.find(int(tokens[i]), before) == i


def test_word_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("byte_bpe_50k.json")
    encoder, tokenizer = WordEncoder(path), Tokenizer.from_file(path)
    texts = [t or "" for t in ODD_TEXTS]
    ids, counts = encoder.encode(texts)
    assert np.split(ids, np.cumsum(counts)[:-1])[0].tolist() == []
    for own, text in zip(np.split(ids, np.cumsum(counts)[:-1]), texts):
        assert own.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_forgets_words_without_changing_ids(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr("tillroll.llm.token_files.KNOWN_WORDS", 20)
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    encoder, tokenizer = WordEncoder(path), Tokenizer.from_file(path)
    for k in range(12):
        texts = [f"Straße{k}, the word{k % 3}... über.\nNext thing{'!' * k} don't", f"the {k}  the\n\nend.\n", "naïve&&&\nthe"]
        ids, counts = encoder.encode(texts)
        for own, text in zip(np.split(ids, np.cumsum(counts)[:-1]), texts):
            assert own.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_index_is_read_back_from_the_files(spark, data_root):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    sample = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string")
    docs, want, start = sample.union(odd), [], 0
    for doc_id, text in sorted(map(tuple, docs.collect())):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in tokenized(spark, docs, path).orderBy("doc_id").collect()] == want
    assert tokenized(spark, docs.limit(0), path).collect() == []


def test_segmentations_decode_to_their_text(spark):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id")], "doc_id bigint, text string")
    sampled = docs.withColumn("s", segmentations.segmented(model, 3)("doc_id", "text"))
    one = sampled.select("doc_id", "text", F.explode("s.ids").alias("ids"))
    rows = one.select("doc_id", "text", "ids", segmentations.decoded(model)("ids").alias("back")).collect()
    assert all(r.text == r.back for r in rows)
    assert max(Counter((r.doc_id, tuple(r.ids)) for r in rows).values()) == 1
    assert {r.doc_id for r in rows} == {i for i, t in enumerate(ODD_TEXTS) if t} | {None}


def test_no_piece_crosses_the_units_of_the_lattice():
    pieces = segmentations.Pieces(jobs.tokenizer_file("piece_bpe_32k.model"))
    spelled = [pieces.spelled[i].decode() for i in pieces.ids]
    assert [x for x in spelled if not segmentations._UNIT.fullmatch(x)] == []


def test_long_runs_and_blanks_use_all_pieces():
    lattice = segmentations.Lattice(jobs.tokenizer_file("piece_bpe_32k.model"))
    texts = ["a" + " " * 16 + "return", "international" * 3000, "=" * 40_000, " " * 5000]
    for text, found in zip(texts, segmentations.sampled(lattice, [1, 2, 3, 4], texts, 2)):
        assert len(found) == 2 and all(np.isfinite(probability) for _, probability, _ in found)
        assert all(lattice.pieces.decode(lattice.piece[edges].tolist()) == text for edges, _, _ in found)
    seen = {lattice.pieces.spelled[i] for found in segmentations.sampled(lattice, list(range(300)), texts[:1] * 300, 2) for edges, _, _ in found for i in lattice.piece[edges]}
    assert any(len(x) > 1 and not x.strip() for x in seen)


def test_common_units_are_not_forgotten(monkeypatch):
    monkeypatch.setattr(segmentations, "KNOWN_UNITS", 8)
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    lattice, learned = segmentations.Lattice(model), []
    learn = lattice.learn
    monkeypatch.setattr(lattice, "learn", lambda units: learned.extend(units) or learn(units))
    # Made up for the test: one common word among ever new ones.
    for n in range(12):
        text = f"common word{chr(97 + n)} Größe{chr(97 + n)} common, {'x' * 40 * n} common"
        whole = segmentations.Lattice(model)
        found, again = (segmentations.sampled(x, [n], [text], 3)[0] for x in (lattice, whole))
        assert len(lattice.known) < 20 and len(found) == len(again) == 3
        for (edges, probability, inclusion), (want, *scores) in zip(found, again):
            assert lattice.piece[edges].tolist() == whole.piece[want].tolist()
            assert [probability, inclusion] == pytest.approx(scores)
    assert learned.count(" common") == 1


def test_segmentations_follow_their_probabilities():
    lattice = segmentations.Lattice(jobs.tokenizer_file("piece_bpe_32k.model"))
    runs = 4000
    first, weight = Counter(), 0.0
    probability = {}
    for found in segmentations.sampled(lattice, list(range(runs)), ["abc de"] * runs, 3):
        assert len({tuple(edges) for edges, _, _ in found}) == 3
        first[tuple(found[0][0])] += 1
        for edges, log_probability, log_inclusion in found:
            probability[tuple(edges)] = np.exp(log_probability)
            weight += np.exp(log_probability - log_inclusion)
    # Probabilities over inclusion probabilities estimate the total mass, which is 1.
    assert weight / runs == pytest.approx(1, abs=0.01)
    for edges, times in first.items():
        assert times / runs == pytest.approx(probability[edges], abs=0.02)


def levels():
    return {"domain": F.col("domain"), "source": F.col("source")}


def mix(spark, rows, weights, share, epochs):
    docs = spark.createDataFrame(rows, "doc_id bigint, domain string, source string, n bigint, tokens string")
    return mixing.mixed(spark, docs, levels(), weights, F.col("n"), share, epochs)


def test_shortages_go_to_siblings_before_other_domains(spark):
    supply = {("a", "a1"): 100, ("a", "a2"): 1000, ("b", "b1"): 1000, ("b", None): 1000}
    rows = [(i * 10_000 + k, d, s, 1, "x") for i, ((d, s), n) in enumerate(supply.items()) for k in range(n)]
    found = Counter((r.domain, r.source) for r in mix(spark, rows, {"domain": {"a": 1.0, "b": 1.0}}, 1200 / 3100, 1).collect())
    assert found == {("a", "a1"): 100, ("a", "a2"): 500, ("b", "b1"): 300, ("b", None): 300}


def test_small_sources_are_used_in_whole_and_part_passes(spark):
    rows = [(k, "a", "small", 2, "x") for k in range(100)] + [(1000 + k, "a", "large", 2, "x") for k in range(900)]
    found = mix(spark, rows, {}, 0.5, 4).collect()
    small = Counter(r.doc_id for r in found if r.source == "small")
    assert sum(small.values()) == 250 and set(small.values()) == {2, 3} and len(small) == 100
    assert sum(r.source == "large" for r in found) == 250
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix(spark, rows, {}, 0.5, 4).collect()))
    assert mix(spark, [], {}, 0.5, 4).collect() == []


def test_mixing_passes_on_all_columns(spark):
    rows = [(i, "a", 1, 99, "x", "y") for i in range(5)] + [(None, None, None, 98, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, size bigint, epoch int, mix_lang string, mix_passes string")
    chosen = mixing.mixed(spark, docs, {"lang": F.col("lang")}, {}, F.coalesce("size", F.lit(0)), 1.0, 1)
    assert chosen.columns == [*docs.columns, "epoch_"]
    assert sorted((tuple(r)[:-1] for r in chosen.collect() if r.doc_id is not None), key=str) == rows[:5]
    assert mixing.mixed(spark, docs.limit(0), {"lang": F.col("lang")}, {}, F.col("size"), 1.0, 1).collect() == []


def test_pipeline_keeps_clean_documents_and_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    names = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == names
        docs = docs.cache()
    assert docs.count() > 650 and docs.select("doc_id").distinct().count() == docs.count()
    assert corpus_pipeline.run(spark, folder).where("size(segmentations) = 0").count() == 0


def test_removing_few_near_duplicates_does_not_shuffle_the_texts(spark):
    # Made-up texts: 4,000 different ones, 20 copies, a repeated row and rows without id.
    rows = [(i, " ".join(f"{i}w{k}" for k in range(6))) for i in range(4000)]
    rows += [(i + 5000, rows[i][1]) for i in range(20)] + [rows[7], (None, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Room for the ids of the removed documents, not for those of the others.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        ids = [r.doc_id for r in kept.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(i for i in ids if i is not None) == list(range(4000)) and ids.count(None) == 2
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_pieces_are_found_and_spelled_many_at_a_time():
    pieces = segmentations.Pieces(jobs.tokenizer_file("piece_bpe_32k.model"))
    # Hashes of pieces, their neighbours and both ends of the range.
    hashed = np.concatenate([pieces.hashes[::-1], pieces.hashes + np.uint64(1), np.array([0, 2**64 - 1], np.uint64)])
    hit, slot = pieces.find(hashed)
    assert hit.tolist() == np.flatnonzero(np.isin(hashed, pieces.hashes)).tolist()
    assert pieces.hashes[slot].tolist() == hashed[hit].tolist()
    ids = [None, pieces.ids[:50].tolist(), [], pieces.byte_ids[[32, 0xC3, 65]].tolist(), None, pieces.ids[9:10].tolist()]
    for rows in (ids, ids[2:], [None], []):
        assert pieces.texts(pa.array(rows, pa.list_(pa.int32()))) == [None if x is None else pieces.decode(x) for x in rows]
