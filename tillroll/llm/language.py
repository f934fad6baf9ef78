"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams of a language (one to three letters,
words padded with blanks), most frequent first. A text is given the language whose
profile its own ranking is least out of place with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.words import slices

PROFILE = 300
UNKNOWN = "und"
_BITS = 21


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    out = np.zeros(0x110000, np.int64)
    for c in range(0x110000):
        if (x := chr(c)).isalpha():
            out[c] = ord(x.lower()[0])
    return out


def _grams(texts: list[str]) -> np.ndarray:
    """All n-grams of the texts, as numbers of up to three letters of 21 bits."""
    codes = _letters()[np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    pairs = codes[:-1] << _BITS | codes[1:]
    triples = (pairs[:-1] << _BITS | codes[2:])[codes[1:-1] != 0]
    return np.concatenate([codes[codes != 0], pairs[(codes[:-1] != 0) | (codes[1:] != 0)] | 1 << 62, triples])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch.column(1)
        for i, j in slices(batch.column(0)):
            texts, langs = batch.column(0)[i:j].to_pylist(), lang[i:j].to_pylist()
            for own in sorted(set(langs)):
                gram, times = np.unique(_grams([t for t, x in zip(texts, langs) if x == own]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([own] * len(gram), pa.string()), pa.array(gram), pa.array(times.astype(np.int64))], ["lang", "gram", "times"])


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of every language, over all rows with text and lang.

    The driver receives ``size`` rows for each language; ties go to the smaller n-gram.
    """
    usable = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = usable.mapInArrow(_counted, "lang string, gram bigint, times bigint").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def predict(profiles: dict[str, np.ndarray], size: int = PROFILE) -> Callable[[Column | str], Column]:
    """A column function from text to ``lang_pred`` and ``score``.

    The score is 1 less the share of the greatest possible distance. A null text or one
    without letters, or an empty set of profiles, gives ``und`` and 0. Of equally near
    languages the first by name is taken.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in names])) if names else np.zeros(0, np.int64)
    places = np.full((len(known) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def one(text: str | None) -> tuple[str, float]:
        gram, times = np.unique(_grams([text or ""]), return_counts=True)
        if not len(gram) or not names:
            return UNKNOWN, 0.0
        gram = gram[np.argsort(-times, kind="stable")[:size]]
        at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
        at[known[at] != gram] = len(known)
        place = places[at]
        apart = np.where(place < 0, size, np.abs(place - np.arange(len(gram))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return names[best], float(1 - apart[best] / (size * len(gram)))

    @arrow_udf("struct<lang_pred:string,score:double>")
    def guess(text: pa.Array) -> pa.Array:
        found = [one(x.as_py()) for x in text]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["lang_pred", "score"])

    return guess


def languages(docs: DataFrame) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them.

    Documents whose crc32 of doc_id leaves 1 on division by 3 are held out: their lang is
    never read, so they measure the accuracy. Returns doc_id, held_out, lang_pred, score.
    A row without doc_id is neither held out nor learned from.
    """
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    profiles = learn_profiles(docs.where(third != 1))
    guessed = docs.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), predict(profiles)("text").alias("guess"))
    return guessed.select("doc_id", "held_out", "guess.*")
