"""Quality rules: counts with fixed limits, and a classifier over hashed n-grams.

The classifier is a logistic regression on the relative frequencies of hashed words and
of hashed runs of four bytes. It is trained on labelled documents and its scores are
calibrated to probabilities on a part of them that training did not see.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.words import BLANKS, mix, slices, text_bytes, windows, words

BUCKET_BITS = 16
#: Labelled documents used for training at most, those with the smallest hash of doc_id.
TRAINING_ROWS = 2000
STEPS = 150
FEATURE_SCALE = 30.0
DECAY = 1e-3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
VERDICT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
           "base_failed:boolean,probability:double,kept:boolean>")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket for words and byte runs, and the calibration of the score."""

    word_weights: np.ndarray
    run_weights: np.ndarray
    slope: float
    shift: float


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def base_counts(text: pa.Array) -> dict[str, np.ndarray]:
    """Words, their code points, symbols, repeated lines and words in repeated triples."""
    data, offsets = text_bytes(text)
    found = words(data, offsets)
    at, hashed = windows(found, 3)
    _, place, times = np.unique(mix(hashed + found.row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(found.row), bool)
    for k in range(3):
        repeated[at[times[place] > 1] + k] = True
    dup_lines = np.zeros(len(text), np.int64)
    for i, x in enumerate(text.to_pylist()):
        if x and "\n" in x:
            lines = [line for line in x.split("\n") if line.strip(BLANKS.decode())]
            dup_lines[i] = len(lines) - len(set(lines))
    return {
        "n_words": np.bincount(found.row, minlength=len(text)),
        "word_chars": _per_row(~_IS_BLANK[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": _per_row(_IS_SYMBOL[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(found.row[repeated], minlength=len(text)),
    }


def _buckets(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every word, bucket of the byte run at every byte, row offsets."""
    data, offsets = text_bytes(text)
    found = words(data, offsets, fold_case=False)
    word = (found.hash >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    run = np.zeros(len(data), np.uint32)
    for k in range(4):
        run[:len(data) - k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    run = (run * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    return found.row, word, run, offsets


def scores(text: pa.Array, model: QualityModel) -> np.ndarray:
    """The calibrated probability that each text is good."""
    row, word, run, offsets = _buckets(text)
    n = len(text)
    by_word = np.bincount(row, model.word_weights[word], n) / np.maximum(1, np.bincount(row, minlength=n))
    summed = np.concatenate(([0.0], np.cumsum(model.run_weights[run], dtype=np.float64)))
    ends = np.maximum(offsets[:-1], offsets[1:] - 3)
    by_run = (summed[ends] - summed[offsets[:-1]]) / np.maximum(1, ends - offsets[:-1])
    return _logistic(model.slope * FEATURE_SCALE * (by_word + by_run) + model.shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _features(text: pa.Array) -> pa.Array:
    """Bucket and relative frequency of all words and byte runs of each text."""
    found = []
    for i in range(len(text)):
        _, word, run, offsets = _buckets(text[i:i + 1])
        run = run[:max(0, offsets[1] - 3)]
        parts = [np.unique(x, return_counts=True) for x in (word, run)]
        bucket = np.concatenate([parts[0][0], parts[1][0].astype(np.int64) + (1 << BUCKET_BITS)])
        share = np.concatenate([times / max(1, times.sum()) for _, times in parts])
        found.append({"bucket": bucket, "share": share})
    return pa.array(found, pa.struct([("bucket", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit the classifier on at most ``rows`` labelled documents; None without both classes.

    Only those rows' features reach the driver. Labels that are null are left out, and
    repeated labels of a document count as their majority.
    """
    labelled = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).alias("good"))
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").select("doc_id", "good", arrow_udf(_features, "struct<bucket:array<int>,share:array<float>>")("text").alias("f"))
    table = texts.select("doc_id", "good", "f.bucket", "f.share").toArrow().sort_by("doc_id")
    good = np.asarray(table["good"]).astype(float)
    if not 0 < good.sum() < len(good):
        return None
    bucket, share = table["bucket"].combine_chunks(), table["share"].combine_chunks()
    row = np.repeat(np.arange(len(good)), np.diff(np.asarray(bucket.offsets)))
    column, value = np.asarray(bucket.flatten()), np.asarray(share.flatten()).astype(float) * FEATURE_SCALE
    held = np.arange(len(good)) % 4 == 3
    balance = np.where(good > 0, 0.5 / good.mean(), 0.5 / (1 - good.mean())) * ~held
    weights, bias = np.zeros(2 << BUCKET_BITS), 0.0
    seen, bias_seen = np.full(len(weights), 1e-8), 1e-8
    for _ in range(STEPS):
        raw = np.bincount(row, weights[column] * value, len(good)) + bias
        error = (_logistic(raw) - good) * balance / len(good)
        slope = np.bincount(column, error[row] * value, len(weights)) + DECAY * weights / len(good)
        seen += slope * slope
        weights -= 0.5 * slope / np.sqrt(seen)
        bias_seen += error.sum() ** 2
        bias -= 0.5 * error.sum() / np.sqrt(bias_seen)
    raw = np.bincount(row, weights[column] * value, len(good)) + bias
    part = held if 0 < good[held].sum() < held.sum() else ~held
    scale, shift = _calibrate(raw[part], good[part])
    half = 1 << BUCKET_BITS
    return QualityModel(weights[:half].astype(np.float32), weights[half:].astype(np.float32), scale, scale * bias + shift)


def _calibrate(raw: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw scores into log odds; targets are drawn in by one case."""
    n = good.sum()
    target = np.where(good > 0, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    x = np.stack([raw, np.ones(len(raw))])
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(fit @ x)
        curve = (x * (p * (1 - p) + 1e-9)) @ x.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x @ (p - target))
        fit -= np.clip(step, -2, 2)
    return float(max(fit[0], 1e-3)), float(fit[1])


def verdict(model: QualityModel | None, least: float = MIN_PROBABILITY) -> Callable[[Column | str], Column]:
    """A column function from text to its counts, probability and verdict (``VERDICT``).

    A null text counts as empty. A text fails the base rules if it has fewer than 50
    words or over half of them stand in repeated triples; it is kept if it passes them
    and the classifier's probability reaches ``least``. Without a model the base rules decide.
    """

    @arrow_udf(VERDICT)
    def judge(text: pa.Array) -> pa.Array:
        parts = []
        for i, j in slices(text):
            own = base_counts(text[i:j])
            own["base_failed"] = (own["n_words"] < MIN_WORDS) | (100 * own["n_repeat_words"] > MAX_REPEATED_PERCENT * own["n_words"])
            own["probability"] = scores(text[i:j], model) if model else np.ones(j - i)
            own["kept"] = ~own["base_failed"] & (own["probability"] >= least)
            parts.append(own)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "probability", "kept"]
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        columns = [pa.array(np.concatenate([p[name] for p in parts]) if parts else [], kind) for name, kind in zip(names, kinds)]
        return pa.StructArray.from_arrays(columns, names)

    return judge


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id with the counts, probability and verdict of every document's whole text."""
    judged = docs.select("doc_id", verdict(train(docs, labels))("text").alias("verdict"))
    return judged.select("doc_id", "verdict.*")
