"""Which tokens of two tokenizers spell the same bytes of a text.

Both encodings of many texts are laid side by side as arrays of the places where their tokens
end. Places where tokens of both end cut the two lists into groups, and within a group every two
tokens whose bytes overlap are linked. No token of either vocabulary reaches over a blank that
follows a visible character, so words are encoded one by one and remembered.

How well an id of one vocabulary translates to one of the other is a matter of the corpus: the
number of documents that link the two.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import PATTERN
from tillroll.llm.recall import Recall
from tillroll.llm.scratch import Scratch
from tillroll.llm.words import slices

KNOWN_WORDS = 150_000
SLICE_BYTES = 1 << 21
#: A link is a * LINK + b for the ids a and b.
LINK = 1 << 32
OF_B = np.uint32(1 << 31)
#: So many of the commonest links are looked up in memory, the others by a join.
COMMON_LINKS = 200_000
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<bigint>, uses array<int>"

_AFTER_SPACE = re.compile(r"\s |[ ]$")
_CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
_BYTE = re.compile("<0x([0-9A-F]{2})>")
# Byte-level vocabularies write bytes without a visible Latin-1 sign as letters from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTES = {chr(byte): byte for byte in range(256) if byte not in _HIDDEN} | {chr(0x100 + k): byte for k, byte in enumerate(_HIDDEN)}


def _words(text: str) -> list[str]:
    """The text with a blank before it, cut before blanks that follow a visible character."""
    found = _CUT.split(text) if _AFTER_SPACE.search(text) else text.split(" ")
    return [" " + word for word in found]


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links and groups of two lists of tokens that spell the same bytes, given by the byte lengths of each.

    Between two neighbouring ends of either list lies one token of both, and every two tokens
    whose bytes overlap have one such stretch in common. Returns the places of the tokens of
    each stretch, and whether it closes a group.
    """
    end_a, end_b = np.cumsum(a), np.cumsum(b)
    in_a, in_b = np.zeros((2, int(end_a[-1]) + 1 if len(end_a) else 1), bool)
    in_a[end_a], in_b[end_b] = True, True
    ends = np.flatnonzero(in_a | in_b)
    closes_a, closes_b = in_a[ends], in_b[ends]
    return np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b, closes_a & closes_b


def aligned_ends(a: list[int], b: list[int]) -> tuple[list[tuple[slice, slice]], list[tuple[int, int]]]:
    """Groups and links of two lists of tokens, given by the byte lengths of each.

    A group is a slice of either list, a link the places of two tokens whose bytes overlap.
    """
    i, j, closes = overlaps(np.array(a), np.array(b))
    cuts_a, cuts_b = ([0, *(x[closes] + 1).tolist()] for x in (i, j))
    return list(zip(map(slice, cuts_a, cuts_a[1:]), map(slice, cuts_b, cuts_b[1:]))), list(zip(i.tolist(), j.tolist()))


def _parts(whole: bytes, ends: np.ndarray) -> Iterator[bytes]:
    return (whole[i:j] for i, j in pairwise([0, *ends.tolist()]))


class Aligner:
    """Aligns a byte-level BPE vocabulary (a) with a SentencePiece model (b)."""

    def __init__(self, a_path: str, b_path: str) -> None:
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(a_path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        made = ["".join(pair.split() if isinstance(pair, str) else pair) for pair in model["merges"]]
        if [model["vocab"][piece] for piece in made] != list(range(256, 256 + len(made))):
            raise ValueError(f"{a_path}: ids don't follow the order of the merges")
        ranks = {bytes(map(_BYTES.__getitem__, piece)): i for piece, i in model["vocab"].items() if i < 256 + len(made)}
        # Marks of special tokens in a text are ordinary text, so the encoding knows none.
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_sizes[list(ranks.values())] = list(map(len, ranks))
        self._b = SentencePieceProcessor(model_file=b_path)
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        b_bytes = [bytes.fromhex(byte[1]) if (byte := _BYTE.fullmatch(piece)) else piece.replace("▁", " ").encode() for piece in pieces]
        if any(b" " in piece.lstrip(b" ") for piece in b_bytes):
            raise ValueError(f"{b_path}: pieces that reach over a blank are not supported")
        self._b_bytes, self._b_sizes = pa.array(b_bytes, pa.large_binary()), np.array(list(map(len, b_bytes)))
        self._names = max(len(self._a_sizes), len(b_bytes))
        self._shown = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(self._names)], pa.large_string())
        self._known = Recall(KNOWN_WORDS, self._encode)

    def _encode(self, words: list[str]) -> Iterator[bytes | None]:
        """The ids of each word in a, then those in b marked by ``OF_B``; None if those of b spell something else."""
        ends = np.cumsum([len(word.encode()) for word in words])
        # Words are encoded in one text up to the next that ends in a blank, for which it matters what follows.
        cuts = [0, *(k for k, word in enumerate(words, 1) if word[-1].isspace()), len(words)]
        a = np.concatenate([self._a.encode_to_numpy("".join(words[i:j]), disallowed_special=()) for i, j in pairwise(cuts) if i < j])
        end_a = np.searchsorted(np.cumsum(self._a_sizes[a]), ends, "right")
        found = self._b.encode([word[1:] for word in words], num_threads=1)
        end_b = np.cumsum(list(map(len, found)))
        b = np.fromiter(chain.from_iterable(found), np.uint32, end_b[-1])
        ids = np.empty(len(a) + len(b), np.uint32)
        n_a, n_b = np.diff(end_a, prepend=0), np.diff(end_b, prepend=0)
        ids[np.arange(len(a)) + np.repeat(end_b - n_b, n_a)] = a
        ids[np.arange(len(b)) + np.repeat(end_a, n_b)] = b | OF_B
        # Byte-level ids always spell their text.
        spelled = np.concatenate(([0], np.cumsum(self._b_sizes[b])))[end_b]
        whole = b"".join(self._b_bytes.take(pa.array(b)).to_pylist())
        for both, word, own in zip(_parts(ids.tobytes(), 4 * (end_a + end_b)), _parts("".join(words).encode(), ends), _parts(whole, spelled)):
            yield both if word == own else None

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts in a and in b, and where each text ends in either."""
        split = [_words(text) if text else [] for text in texts]
        self._known.prepare(set(chain.from_iterable(split)))
        encoded = []
        for words in split:
            found = list(map(self._known.__getitem__, words))
            encoded.append(b"" if None in found else b"".join(found))
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        ends = np.cumsum(list(map(len, encoded))) // 4
        of_b = ids >= OF_B
        end_b = np.concatenate(([0], np.cumsum(of_b)))[ends]
        return ids[~of_b], ids[of_b] ^ OF_B, ends - end_b, end_b

    def _groups(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, ends: np.ndarray) -> list[str]:
        """The groups of each text as text; ``cut_a`` and ``cut_b`` are the places after each group."""
        size_a, size_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        shown = np.empty(len(a) + len(b), np.int64)
        # In each group the tokens of a come first.
        shown[np.arange(len(a)) + np.repeat(cut_b - size_b, size_a)] = a
        shown[np.arange(len(b)) + np.repeat(cut_a, size_b)] = b
        shown[cut_a + cut_b - size_b - 1] += self._names
        shown[cut_a + cut_b - 1] += 2 * self._names
        text = self._shown.take(pa.array(shown))
        _, offsets, data = text.buffers()
        at = np.frombuffer(offsets, np.int64)[np.concatenate(([0], ends))].tolist()
        whole = data.to_pybytes() if data is not None else b""
        return [whole[i:max(i, j - 1)].decode() for i, j in pairwise(at)]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` for some texts."""
        a, b, end_a, end_b = self._tokens(texts)
        i, j, closes = overlaps(self._a_sizes[a], self._b_sizes[b])
        link = a[i].astype(np.int64) * LINK + b[j]
        # A text's last link is that of its last token.
        end_link = np.searchsorted(i, end_a)
        end_group = np.concatenate(([0], np.cumsum(closes)))[end_link]
        distinct = [np.unique(link[x:y], return_counts=True) for x, y in pairwise([0, *end_link.tolist()])]
        offsets = pa.array(np.cumsum([0, *(len(x) for x, _ in distinct)]), pa.int32())
        links, uses = map(np.concatenate, zip(*distinct))
        counts = [pa.array(np.diff(x, prepend=0), pa.int64()) for x in (end_a, end_b, end_group, end_link)]
        groups = self._groups(a, b, i[closes] + 1, j[closes] + 1, end_a + end_b)
        return [*counts, pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(links, pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array(uses, pa.int32()))]


@cache
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def _aligned(a_path: str, b_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", *(field.split()[0] for field in ALIGNED.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1), SLICE_BYTES):
                columns = _aligner(a_path, b_path).align([t or "" for t in batch.column(1)[i:j].to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], *columns], names)

    return run


def aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Both encodings of every whole text, aligned; one row for each row of ``docs``.

    ``a_path`` is a byte-level BPE file of the tokenizers library, ``b_path`` a SentencePiece
    model; every executor can open both. The text is encoded with a blank before it.

    n_a, n_b: tokens. n_groups: shortest stretches at whose end a token of either ends.
    groups: their ids, ``a1,a2|b1;a3|b2,b3``. n_links: pairs of tokens whose bytes overlap.
    links, uses: the distinct pairs of ids among them (a * 2^32 + b) and how often each occurs.

    A text that is null or empty, or whose tokens don't spell it, has none.
    """
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return kept.mapInArrow(_aligned(a_path, b_path), f"doc_id bigint, {ALIGNED}")


def with_link_counts(spark: SparkSession, alignments: DataFrame) -> DataFrame:
    """``alignments`` with how common its links are in the corpus.

    The count of a pair of ids is the number of rows that link them. n_best: links whose
    count is the highest of all pairs with the same first id. count_sum: counts of all links.

    Pairs are counted before they travel. Nearly all links of a text are common ones. Their
    counts go to every task, up to ``COMMON_LINKS`` of them, and only the other links are
    shuffled, so that the shuffle stays small however many pairs of ids the corpus links.
    """
    scratch = Scratch(spark, "alignments")
    rows = scratch.save(alignments.withColumn("row", F.monotonically_increasing_id()), "rows")
    counts = scratch.save(rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "counts")
    first = F.shiftright("link", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    rated = scratch.save(counts.withColumn("a", first).join(most, "a").select("link", "n", (F.col("n") == F.col("most")).alias("best")), "rated")
    common = scratch.save(rated.orderBy(F.desc("n"), "link").limit(COMMON_LINKS), "common")
    others = scratch.save(rated.join(F.broadcast(common.select("link")), "link", "left_anti"), "others")

    each = rows.select("row", F.explode(F.arrays_zip("links", "uses")).alias("x")).select("row", F.col("x.links").alias("link"), F.col("x.uses").alias("uses"))
    rates = each.join(F.broadcast(common), "link")
    if not others.isEmpty():
        rates = rates.union(each.join(F.broadcast(common.select("link")), "link", "left_anti").join(others, "link"))
    sums = rates.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("n_best"), F.sum(F.col("uses") * F.col("n")).alias("count_sum"))
    found = rows.drop("links", "uses").join(sums, "row", "left").drop("row")
    return found.withColumn("n_best", F.coalesce("n_best", F.lit(0))).withColumn("count_sum", F.coalesce("count_sum", F.lit(0)))
