"""Byte-level BPE, alignments of two tokenizers and the prefix tree against plain versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import alignments, byte_pairs, prefix_trie

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
A_FILE, B_FILE = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")

#: Made up for the tests: odd blanks, marks of special tokens, long runs, several scripts.
TEXTS = [
    None, "", " ", "  ", "a", "don't  we'LL 12ab  \n\n x ", "end <|endoftext|> next </s> <0x41>", "\x1c\x1d a b c　　d\x85 e",
    "x" * 5000, " " * 3001 + "y", "=-" * 700, "汉字没有空格的一句话" * 40, "Größe naïve Ελλάδα 😀😀", "▁ already marked", "word \n", "same text", "same text", "tab\tand\r\nline ",
]


def documents(spark):
    """The texts with a null id and columns whose names the operators use themselves."""
    rows = [(i if i else None, t, "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, row int")


@pytest.fixture(scope="module")
def library():
    import tiktoken

    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.BytePairs(RANKS)._ranks, special_tokens={})


def test_byte_pairs_match_the_library(spark, library):
    rows = byte_pairs.encoded_texts(documents(spark), RANKS).collect()
    want = [(i if i else None, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS)]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in rows), key=str) == sorted(want, key=str)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n'sabté1.ß "), st.characters(exclude_categories=["Cs", "Cn"]))), max_size=8))
def test_byte_pairs_of_any_text(texts):
    import tiktoken

    coder = _shared_coder()
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=coder._ranks, special_tokens={})
    assert coder.encode(texts) == [b"".join(i.to_bytes(4, "little") for i in own.encode_ordinary(t)) for t in texts]


def _shared_coder():
    return byte_pairs._coder(RANKS)


def test_words_are_remembered_within_the_bound(monkeypatch, library):
    monkeypatch.setattr(byte_pairs, "KNOWN_RUNS", 2)
    coder = byte_pairs.BytePairs(RANKS)
    for text in ("one two three", "two four", "five two one", "one two three"):
        assert coder.encode([text]) == [b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))]


def test_a_word_is_merged_once_whatever_signs_follow_it(monkeypatch):
    coder, merged = byte_pairs.BytePairs(RANKS), []
    contract = coder._contracted
    monkeypatch.setattr(coder, "_contracted", lambda words: merged.extend(words) or contract(words))
    # Made up for the test: no piece of the vocabulary spells this word.
    for text in ("a qzxvqj b", "a qzxvqj, b", "a qzxvqj. b", "(a qzxvqj) b"):
        coder.encode([text])
    assert merged.count(b" qzxvqj") == 1


def test_decoding_many_texts_in_parts(monkeypatch, library):
    monkeypatch.setattr(byte_pairs, "TOKENS_AT_ONCE", 3)
    coder, texts = _shared_coder(), ["", "one two three four five", "", "Größe", "x", ""]
    ids = [library.encode_ordinary(t) for t in texts]
    # Ids that the vocabulary lacks are left out.
    ids[4] += [-1, 10**6]
    assert coder.decode(np.array(sum(ids, []), np.int32), np.cumsum([len(i) for i in ids])) == [t.encode() for t in texts]


def plain_alignment(text: str | None, a_tokens, b_tokens):
    """Tokens with their byte ranges, then all pairs of ranges compared."""
    spelled = (" " + text).encode() if text else b""
    if not text or b"".join(x for _, x in a_tokens) != spelled or b"".join(x for _, x in b_tokens) != spelled:
        return 0, 0, 0, "", Counter()

    def ranges(tokens):
        at = 0
        for i, piece in tokens:
            yield i, at, at + len(piece)
            at += len(piece)

    a, b = list(ranges(a_tokens)), list(ranges(b_tokens))
    links = Counter((x, y) for x, i, j in a for y, k, m in b if i < m and k < j)
    cuts = sorted({j for *_, j in a} & {j for *_, j in b})
    groups = [",".join(str(x) for x, _, j in a if low < j <= high) + "|" + ",".join(str(x) for x, _, j in b if low < j <= high) for low, high in zip([0, *cuts], cuts)]
    return len(a), len(b), len(cuts), ";".join(groups), links


def test_alignments_match_plain_version(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, model = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
    tokenizer.encode_special_tokens = True
    letters = {chr(b): b for b in range(256) if b not in alignments._HIDDEN} | {chr(0x100 + k): b for k, b in enumerate(alignments._HIDDEN)}

    def b_bytes(i):
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    want = {}
    for i, text in enumerate(TEXTS):
        a = [(x, bytes(letters[c] for c in tokenizer.id_to_token(x))) for x in tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
        want[i if i else None] = plain_alignment(text, a, [(x, b_bytes(x)) for x in model.encode(text or "")])
    counts = Counter(pair for *_, links in want.values() for pair in links)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)

    rows = alignments.with_link_counts(spark, alignments.aligned(documents(spark), A_FILE, B_FILE)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        n_a, n_b, n_groups, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links) == (n_a, n_b, n_groups, groups, sum(links.values()))
        assert r.n_best == sum(n for pair, n in links.items() if counts[pair] == best[pair[0]])
        assert r.count_sum == sum(n * counts[pair] for pair, n in links.items())


def test_only_rare_links_are_shuffled(spark, monkeypatch):
    found = alignments.aligned(documents(spark), A_FILE, B_FILE)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = alignments.with_link_counts(spark, found)
        assert "hashpartitioning(link" not in counted._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(alignments, "COMMON_LINKS", 3)
        split = alignments.with_link_counts(spark, found)
        assert "hashpartitioning(link" in split._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, split.collect())) == sorted(map(str, counted.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@given(st.lists(st.integers(1, 4), min_size=1, max_size=9), st.lists(st.integers(1, 4), min_size=1, max_size=9))
def test_links_are_all_overlaps(a, b):
    short, long = sorted((a, b), key=sum)
    short = [*short, sum(long) - sum(short)] if sum(long) > sum(short) else short
    _, links = alignments.aligned_ends(short, long)
    want = [(i, j) for i in range(len(short)) for j in range(len(long))
            if sum(short[:i]) < sum(long[:j + 1]) and sum(long[:j]) < sum(short[:i + 1])]
    assert sorted(links) == want


def plain_tree(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    found = []
    for node, own in members.items():
        under = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(c) for c in sorted(own) if tuple(convs[c]) == node)
        parent = min(members[node[:-1]]) if node else None
        found.append((min(own), len(node), parent, len(own), len(children[node]), sum(not children[n] for n in under), saved, sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("container, levels", [(4096, 8), (1, 1), (1, 8), (2, 3)])
def test_prefix_trie_matches_plain_version(spark, monkeypatch, container, levels):
    monkeypatch.setattr(prefix_trie, "CONTAINER", container)
    monkeypatch.setattr(prefix_trie, "LEVELS", levels)
    # Chat turns made up for the test; conversation 90 is long, 91 and 92 have no turns.
    say = lambda *words: [("user" if i % 2 == 0 else "assistant", w) for i, w in enumerate(words)]
    convs = {1: say("hi", "yes?", "a"), 2: say("hi", "yes?", "b"), 30: say("hi", "yes?", "a"), 4: say("hi"), 5: say("bye", "", "x"), 6: say("bye", "", "x"), 7: say("hi", "no", "a"),
             8: say("hi", "yes?", "a", "more"), 90: say(*["go on"] * 23), 93: say(*["go on"] * 12), 91: [], 92: []}
    rows = [(c, t, role, text or None, "x") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, key string")
    everyone = spark.createDataFrame([(c,) for c in [*convs, None, 1]], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie.prefix_trie(spark, turns, everyone).collect()]
    assert sorted(got, key=str) == plain_tree(convs)


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie.prefix_trie(spark, turns, turns).collect() == []
    docs = documents(spark).limit(0)
    assert byte_pairs.encoded_texts(docs, RANKS).collect() == []
    assert alignments.with_link_counts(spark, alignments.aligned(docs, A_FILE, B_FILE)).collect() == []
