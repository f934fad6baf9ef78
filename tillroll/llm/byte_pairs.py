"""Byte-level BPE encoding and decoding, with the merges of each word found by SQL.

Every task keeps a small DuckDB database with the vocabulary and the table of its merges. A
recursive query takes all new words of a slice at once: the pairs of neighbouring tokens join
the merge table, each word's leftmost pair of least rank is contracted, together with equal
pairs to its right, and words without such a pair are done. Words met before are remembered,
each on its own, so that signs next to a word don't make it new. Decoding selects the pieces of
each text's ids from the list of all pieces and puts them together.

Inside the database a token is one character, its mark, and bytes are Latin-1 characters. So
a word is a string, and contracting a pair is a replacement in it.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate, batched, chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.recall import Recall
from tillroll.llm.words import slices

#: What is encoded on its own: contractions, letters, digits, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered runs of letters, digits, signs or white space.
KNOWN_RUNS = 150_000
WORDS_AT_ONCE = 50_000
TOKENS_AT_ONCE = 1 << 18
TEXTS_AT_ONCE = 1000
SLICE_BYTES = 1 << 20
MEMORY = "250MB"
FIRST_MARK = 1 << 16

MERGES_SQL = """
CREATE TABLE merges AS
SELECT a.mark || b.mark AS pair, t.id::BIGINT << 32 AS rank
FROM (SELECT id, mark, piece, unnest(range(1, length(piece))) AS cut FROM vocabulary) t
JOIN vocabulary a ON a.piece = left(t.piece, t.cut)
JOIN vocabulary b ON b.piece = substr(t.piece, t.cut + 1)
"""

CONTRACT_SQL = f"""
WITH RECURSIVE state(word, tokens, done) AS (
    SELECT word, tokens, false FROM words
    UNION ALL
    SELECT word,
           CASE WHEN least IS NULL THEN tokens
                ELSE replace(tokens, substr(tokens, least & {(1 << 32) - 1}, 2), chr(({FIRST_MARK} + (least >> 32))::INT)) END,
           least IS NULL
    FROM state LEFT JOIN (
        SELECT word, min(rank | place) AS least
        FROM (SELECT word, unnest(t[:-2]) || unnest(t[2:]) AS pair, unnest(range(1, len(t))) AS place
              FROM (SELECT word, string_split(tokens, '') AS t FROM state WHERE NOT done))
        JOIN merges USING (pair)
        GROUP BY word
    ) USING (word)
    WHERE NOT done
)
SELECT word, tokens FROM state WHERE done ORDER BY word
"""

PIECES_SQL = """
CREATE TABLE pieces AS
SELECT list(piece ORDER BY range) AS pieces
FROM range((SELECT max(id) + 1 FROM vocabulary)) LEFT JOIN vocabulary ON id = range
"""

DECODE_SQL = """
SELECT text, coalesce(array_to_string(list_select(pieces, places), ''), '') AS piece
FROM texts, pieces
"""

_WORDS = regex.compile(PATTERN)


def _parts(whole: str | bytes, sizes: list[int]) -> list:
    ends = list(accumulate(sizes, initial=0))
    return [whole[a:b] for a, b in pairwise(ends)]


class BytePairs:
    """Encodes and decodes with the ranks of one vocabulary file: base64 token and rank on each line."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self._ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        pieces = [token.decode("latin-1") for token in self._ranks]
        marks = [chr(FIRST_MARK + rank) for rank in self._ranks.values()]
        self._single = np.array([FIRST_MARK + self._ranks[bytes([byte])] for byte in range(256)], "<u4")
        # Without a folder for it, nothing is ever written to the executor's disk.
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY, "temp_directory": ""})
        self._db.register("file", pa.table({"id": pa.array(self._ranks.values(), pa.int32()), "piece": pieces, "mark": marks}))
        self._db.execute("CREATE TABLE vocabulary AS SELECT * FROM file")
        self._db.execute(MERGES_SQL)
        self._db.execute(PIECES_SQL)
        self._known = Recall(KNOWN_RUNS, self._ids)

    def _contracted(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        marks = self._single[np.frombuffer(b"".join(words), np.uint8)].tobytes().decode("utf-32-le")
        single = _parts(marks, list(map(len, words)))
        self._db.register("words", pa.table({"word": pa.array(range(len(words)), pa.int32()), "tokens": single}))
        tokens = self._db.sql(CONTRACT_SQL).to_arrow_table()["tokens"].to_pylist()
        ids = np.frombuffer("".join(tokens).encode("utf-32-le"), "<u4") - np.uint32(FIRST_MARK)
        return _parts(ids.tobytes(), [4 * len(t) for t in tokens])

    def _ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        raw = [word.encode() for word in words]
        whole = list(map(self._ranks.get, raw))
        others = (word for word, rank in zip(raw, whole) if rank is None)
        contracted = chain.from_iterable(map(self._contracted, batched(others, WORDS_AT_ONCE)))
        for rank in whole:
            yield next(contracted) if rank is None else rank.to_bytes(4, "little")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        split = list(map(_WORDS.findall, texts))
        self._known.prepare(set(chain.from_iterable(split)))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of texts whose ids follow each other and end at ``ends``."""
        found = [b""] * len(ends)
        for first in range(0, len(ids), TOKENS_AT_ONCE):
            part = ids[first:first + TOKENS_AT_ONCE]
            text = np.arange(np.searchsorted(ends, first, "right"), np.searchsorted(ends, first + len(part)) + 1)
            cuts = np.concatenate(([0], np.minimum(ends[text] - first, len(part))))
            # Places in a list count from 1; there is nothing at 0.
            places = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.maximum(part.astype(np.int64) + 1, 0)))
            self._db.register("texts", pa.table({"text": text, "places": places}))
            pieces = self._db.sql(DECODE_SQL).to_arrow_table()
            for i, piece in zip(pieces["text"].to_pylist(), pieces["piece"].to_pylist()):
                found[i] += piece.encode("latin-1")
        return found


@cache
def _coder(path: str) -> BytePairs:
    return BytePairs(path)


def encoded(ranks: str) -> Callable[[Column | str], Column]:
    """A column function from text to its ids; a null or empty text has none.

    ``ranks`` is a vocabulary file that every executor can open. Marks of special tokens
    in a text are ordinary text.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in batches:
            for i, j in slices(text, SLICE_BYTES):
                found = _coder(ranks).encode([t or "" for t in text[i:j].to_pylist()])
                ends = np.cumsum([0, *map(len, found)]) // 4
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return encode


def decoded(ranks: str) -> Callable[[Column | str], Column]:
    """A column function from ids to the bytes they stand for.

    Null or empty ids give no bytes; ids that the vocabulary lacks, or null, are left out.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for i in range(0, len(ids), TEXTS_AT_ONCE):
                part = ids[i:i + TEXTS_AT_ONCE]
                sizes = part.value_lengths().fill_null(0).to_numpy()
                flat = part.flatten().fill_null(-1).to_numpy()
                yield pa.array(_coder(ranks).decode(flat, np.cumsum(sizes, dtype=np.int64)), pa.binary())

    return decode


def encoded_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id, the ids of every whole text, and the bytes they decode to; one row per row of ``docs``."""
    ids = docs.select("doc_id", encoded(ranks)("text").alias("ids"))
    return ids.withColumn("decoded", decoded(ranks)("ids"))
