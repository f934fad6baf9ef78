"""Token ids of a corpus in files, one wavelet matrix per shard.

Documents are sorted by doc_id, encoded, closed with an end id and written in shards of
a bounded number of tokens. A shard is one Parquet file with one row: its place, the
doc_ids and lengths of its documents and the matrix. Any file system that Spark writes
to will do, and a lost task is simply written again.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch
from tillroll.llm.wavelet import WaveletMatrix
from tillroll.llm.words import slices

END_ID = 2
SHARD_TOKENS = 1 << 21
KNOWN_WORDS = 800_000
WORDS_AT_ONCE = 50
SLICE_BYTES = 1 << 22
SHARD_SCHEMA = "part int, shard int, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, tokens binary"

_BLANK_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")
_LETTER = r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]"
_SIGN = r"[!-&(-/:-@\[-`{-~]"
_PLAIN = re.compile(rf" ?{_LETTER}+{_SIGN}*(?:\n{_LETTER}+{_SIGN}*)*")
#: Pieces that would join letters to signs, a line feed to a word, or two plain words.
_JOINS = re.compile(rb" ?(?:[\x80-\xbf]|[A-Za-z]|[\xc3-\xc5][\x80-\xbf])+[!-/:-@\[-`{-~\n]|[^\s]+\n.*|\n[A-Za-z\xc3-\xc5].*|.*[^\x00]\x00.*|\x00+[^\x00].*", re.DOTALL)
# Byte-level vocabularies write bytes without a visible Latin-1 sign as letters from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SHOWN = np.arange(256, dtype="<u4")
_SHOWN[_HIDDEN] = np.arange(0x100, 0x100 + len(_HIDDEN))


class WordEncoder:
    """Encodes texts word by word with a byte-level tokenizer and remembers the words.

    Its pattern never joins a blank to what stands before it, so a text may be cut before
    each blank that follows a visible character, without any change to the ids. Plain words
    of Latin letters with signs after them go to the tokenizer's model many at a time: no
    piece of the vocabulary reaches across the places where the pattern would cut them.
    Added tokens such as an end mark keep their own id wherever a text spells them, so texts
    are cut there first. When the memory is full, words that were met only once are dropped.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.lstrip or token.rstrip or token.single_word for token in added):
            raise ValueError("added tokens whose match depends on the text around them are not supported")
        spelled = sorted((token.content for token in added), key=len, reverse=True)
        self._added = re.compile(f"({'|'.join(map(re.escape, spelled)) or '(?!)'})")
        self._model = Tokenizer(self._tokenizer.model)
        byte = {chr(shown): k for k, shown in enumerate(_SHOWN.tolist())}
        pieces = (bytes(map(byte.__getitem__, piece)) for piece in self._model.get_vocab() if piece not in spelled)
        self._plain = re.compile("(?!)") if any(map(_JOINS.match, pieces)) else _PLAIN
        self._gap = self._model.token_to_id(chr(_SHOWN[0]))
        self._codes: dict[str, int] = {}
        self._ids, self._ends, self._again = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, bool)

    def _forget(self) -> None:
        """Keep only the words that were met again after they were learnt."""
        kept = np.flatnonzero(self._again)
        words = list(self._codes)
        self._codes = {words[k]: i for i, k in enumerate(kept.tolist())}
        lengths = np.diff(self._ends)
        self._ids = self._ids[np.repeat(self._again, lengths)]
        self._ends = np.concatenate(([0], np.cumsum(lengths[kept])))
        self._again = np.zeros(len(kept), bool)

    def _plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words in one array, and the number of ids of each word."""
        groups = ["\0".join(words[i:i + WORDS_AT_ONCE]) + "\0" for i in range(0, len(words), WORDS_AT_ONCE)]
        shown = [_SHOWN[np.frombuffer(group.encode(), np.uint8)].tobytes().decode("utf-32-le") for group in groups]
        found = self._model.encode_batch_fast(shown, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32)
        gaps = np.flatnonzero(ids == self._gap)
        return np.delete(ids, gaps), np.diff(gaps, prepend=-1) - 1

    def _learn(self, words: list[str]) -> None:
        plain, others = [], []
        for word, match in zip(words, map(self._plain.fullmatch, words)):
            (plain if match else others).append(word)
        ids, lengths = self._plain_ids(plain) if plain else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        found = [x.ids for x in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        lengths = np.concatenate([lengths, np.array([len(x) for x in found], np.int64)])
        self._codes.update(zip(chain(plain, others), range(len(self._codes), len(self._codes) + len(words))))
        self._ids = np.concatenate([self._ids, ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
        self._again = np.concatenate([self._again, np.zeros(len(words), bool)])

    def _cut(self, text: str) -> list[str]:
        """The words of a text that has added tokens or a blank after other white space."""
        words = []
        for k, part in enumerate(self._added.split(text)):
            if k % 2:
                words.append(part)
            elif part:
                first, *others = _CUT.split(part)
                words += [first, *(" " + word for word in others)]
        return words

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        if len(self._codes) > KNOWN_WORDS:
            self._forget()
        odd = {i: self._cut(text) for i, text in enumerate(texts) if _BLANK_AFTER_SPACE.search(text) or self._added.search(text)}
        usual = ["" if i in odd else text for i, text in enumerate(texts)]
        split = pc.split_pattern(pa.array(usual, pa.large_string()), " ")
        starts, counts = split.offsets.to_numpy()[:-1], np.diff(split.offsets.to_numpy())
        distinct = split.values.dictionary_encode()
        after_blank = [" " + word for word in distinct.dictionary.to_numpy(zero_copy_only=False)]
        names = [*after_blank, *(text.partition(" ")[0] for text in usual), *chain.from_iterable(odd.values())]
        known = len(self._codes)
        if fresh := set(names).difference(self._codes):
            self._learn(list(fresh))
        codes = np.fromiter(map(self._codes.__getitem__, names), np.int64, len(names))
        self._again[codes[codes < known]] = True
        of_usual, of_firsts, of_odd = np.split(codes, [len(after_blank), len(after_blank) + len(texts)])
        code = of_usual[distinct.indices.to_numpy()]
        code[starts] = of_firsts
        if odd:
            sizes = list(map(len, odd.values()))
            code = np.insert(code, np.repeat(starts[list(odd)], sizes), of_odd)
            counts[list(odd)] += sizes
        lengths = self._ends[code + 1] - self._ends[code]
        total = np.concatenate(([0], np.cumsum(lengths)))
        at = np.repeat(self._ends[code] - total[:-1], lengths) + np.arange(total[-1])
        return self._ids[at], np.diff(total[np.concatenate(([0], np.cumsum(counts)))])


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _shards(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(shard: int, docs: list, lengths: list, ids: list) -> pa.RecordBatch:
        sequence = np.concatenate(ids)
        row = [TaskContext.get().partitionId(), shard, len(sequence), docs, lengths, WaveletMatrix.build(sequence).to_bytes()]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], ["part", "shard", "n_tokens", "doc_ids", "lengths", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        shard, docs, lengths, ids, held = 0, [], [], [], 0
        for batch in batches:
            for first, end in slices(batch.column(1), SLICE_BYTES):
                rows = batch.slice(first, end - first)
                encoded, counts = encoder.encode([x or "" for x in rows.column(1).to_pylist()])
                ends = np.cumsum(counts)
                closed = np.insert(encoded, ends, END_ID)
                docs += rows.column(0).to_pylist()
                lengths += (counts + 1).tolist()
                ids.append(closed)
                held += len(closed)
                if held >= SHARD_TOKENS:
                    yield packed(shard, docs, lengths, ids)
                    shard, docs, lengths, ids, held = shard + 1, [], [], [], 0
        if docs:
            yield packed(shard, docs, lengths, ids)

    return run


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every whole text and write the shards to the new folder ``path``.

    ``tokenizer`` is a tokenizer file that every executor can open. A null text counts as
    empty; documents without doc_id come first, those that share one by their text.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.length("text")).sortWithinPartitions("doc_id", F.length("text"), "text")
    ordered.mapInArrow(_shards(tokenizer), SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "none").parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = WaveletMatrix.from_bytes(row["tokens"]).tokens().astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            n = len(sums)
            columns = [pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                       pa.array(starts, pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder, from its files: doc_id, start, n_tokens, ids_crc32.

    ``start`` is the number of ids of all documents before it, ``ids_crc32`` the checksum
    of its ids as little-endian 32-bit numbers.
    """
    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    shards = files.select("part", "shard", "n_tokens")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    offsets = shards.withColumn("within", within).join(before, "part").select("part", "shard", (F.col("part_start") + F.col("within")).alias("shard_start"))
    read = files.mapInArrow(_read, "part int, shard int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(offsets, ["part", "shard"]).select("doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the corpus to a new folder in shared storage and return its index, read back."""
    path = Scratch(spark, "tokens").path("shards")
    write_tokens(docs, tokenizer, path)
    return token_index(spark, path)
