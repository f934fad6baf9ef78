"""Secret scans: fixed patterns, and Markov models of random strings and of identifiers.

Two character-pair models are trained from labelled samples. A long run of letters and
digits is reported if it is far likelier as a random string than as an ordinary
identifier. All of it is DataFrame expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import spare_name

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
KINDS = ("assign", "access", "hex", "random")
RUN = r"[A-Za-z0-9+/_-]{20,}+"
SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Documents whose words are the ordinary identifiers of the samples.
SAMPLE_DOCS = 100
SAMPLE_PARTS = 12
#: A run is reported if its log-likelihood ratio exceeds this many nats.
LEAST_RATIO = 15.0
MASK = "[secret]"


def samples(docs: DataFrame, rows: int = SAMPLE_DOCS) -> DataFrame:
    """Labelled strings (value, is_random) from at most ``rows`` documents.

    Ordinary identifiers are the words of these documents, as written and in upper and
    lower case, alone and joined in pairs. Each has random counterparts: digests of it in
    base 64, in hexadecimal and in capitals with digits.
    """
    some = docs.where("doc_id is not null and text is not null").select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows)
    word = some.select(F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{3,19}\b"), 0)).alias("word")).distinct().repartition(SAMPLE_PARTS)
    digest = F.sha2("word", 256)
    packed = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    ordinary = F.array(F.col("word"), F.lower("word"), F.upper("word"), F.concat(F.lower("word"), F.lit("_"), F.initcap("word")))
    random = F.array(packed, digest, F.upper(F.regexp_replace(packed, "[+/]", "7")), packed)
    return word.select(F.explode(ordinary).alias("value"), F.lit(False).alias("is_random")).union(
        word.select(F.explode(random), F.lit(True)))


def ratio_table(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio (random to ordinary) of each sign after each other sign.

    Row 0 is for the first sign of a string. The driver receives one count for each pair
    of signs and label.
    """
    n = len(SIGNS) + 1
    signs = F.split("value", "")
    pairs = labelled.where("value <> ''").select("is_random", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), signs).alias("a"), signs.alias("b"))).alias("p"))
    place = lambda sign: F.when(sign == "", 0).otherwise(F.instr(F.lit(SIGNS), sign))
    counts = pairs.where("p.b is not null").groupBy("is_random", "p.a", "p.b").count().select("is_random", place(F.col("a")).alias("a"), place(F.col("b")).alias("b"), "count").collect()
    table = {True: [[0.5] * n for _ in range(n)], False: [[0.5] * n for _ in range(n)]}
    for row in counts:
        table[row.is_random][row.a][row.b] += row["count"]
    return [log(r / sum(random)) - log(o / sum(ordinary)) for random, ordinary in zip(table[True], table[False]) for r, o in zip(random, ordinary)]


def _spans(text: Column, pattern: str, found: Column, kind: str, good: Column | None = None) -> Column:
    """Start, kind and end of every match: the lengths of matches and of the gaps add up."""
    gaps = F.split(text, pattern, -1)
    rank = F.lit(KINDS.index(kind))
    none = F.array().cast("array<struct<start:int,kind:int,stop:int>>")
    parts = F.arrays_zip(found.alias("match"), F.slice(gaps, 1, F.size(found)).alias("gap"), (good if good is not None else F.transform(found, lambda _: F.lit(True))).alias("good"))
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        span = F.struct(begin.alias("start"), rank.alias("kind"), end.alias("stop"))
        return F.struct(end.alias("at"), F.when(part["good"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(parts, start, step, lambda state: state["spans"])).otherwise(none)


def _ratio(value: Column, table: Column) -> Column:
    """The log-likelihood ratio of a string."""

    def step(state: Column, sign: Column) -> Column:
        code = F.instr(F.lit(SIGNS), sign)
        return F.struct(code.alias("before"), (state["sum"] + F.element_at(table, state["before"] * (len(SIGNS) + 1) + code + 1)).alias("sum"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum")), step, lambda state: state["sum"])


def with_spans(docs: DataFrame, ratios: list[float], name: str = "spans") -> DataFrame:
    """``docs`` with an array of secrets (start, kind, stop) in code points, sorted.

    ``kind`` is a place in ``KINDS``. Base patterns are leftmost and never overlap within
    a kind; runs that overlap none of them are added if the models call them random. A
    null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    found = F.struct(*(F.regexp_extract_all(text, F.lit(p), g).alias(k) for k, p, g in (
        ("assign", ASSIGN, 0), ("value", ASSIGN, 2), ("access", ACCESS, 0), ("hex", HEX, 0), ("run", RUN, 0))))
    matched = docs.withColumn(name, found)
    f = F.col(name)
    none = F.array().cast("array<struct<start:int,kind:int,stop:int>>")
    base = F.concat(_spans(text, ASSIGN, f["assign"], "assign", F.transform(f["value"], lambda v: F.length(v) >= 6)),
                    _spans(text, ACCESS, f["access"], "access"), _spans(text, HEX, f["hex"], "hex"))
    random = _spans(text, RUN, f["run"], "random", F.transform(f["run"], lambda v: _ratio(v, table) > LEAST_RATIO))
    any_match = (F.size(f["assign"]) > 0) | (F.size(f["access"]) > 0) | (F.size(f["hex"]) > 0) | (F.size(f["run"]) > 0)
    both = matched.withColumn(name, F.when(any_match, F.struct(base.alias("base"), random.alias("random"))))
    added = F.filter(f["random"], lambda r: ~F.exists(f["base"], lambda b: (b["start"] < r["stop"]) & (r["start"] < b["stop"])))
    return both.withColumn(name, F.when(f.isNull(), none).otherwise(F.array_sort(F.concat(f["base"], added))))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """The secrets of every document's whole text.

    Returns doc_id, the number of base matches of each kind, ``base_sha256`` (digest of
    the base spans as ``kind:start:end``, joined by commas), ``spans`` (all spans, written
    likewise) and ``n_random`` (spans that the models added).
    """
    spans = with_spans(docs.select("doc_id", "text"), ratio_table(samples(docs))).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return spans.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]), F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"), count("random").alias("n_random"))


def masked(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask, wherever its value occurs."""
    name = spare_name(docs, "spans_to_mask")
    spans = with_spans(docs, ratios, name)
    values = F.array_distinct(F.transform(name, lambda s: F.substring(F.col("text"), s["start"] + 1, s["stop"] - s["start"])))
    longest = F.reverse(F.array_sort(F.transform(values, lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    text = F.aggregate(longest, F.col("text"), lambda t, v: F.replace(t, v["v"], F.lit(MASK)))
    return spans.withColumn("text", F.when(F.size(name) > 0, text).otherwise(F.col("text"))).drop(name)
