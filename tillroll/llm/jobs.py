"""Runnable jobs over a folder with the tables ``documents``, ``labels`` and ``embeddings``.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignments,
    byte_pairs,
    language,
    licences,
    mixing,
    near_texts,
    near_vectors,
    prefix_trie,
    pseudonyms,
    quality,
    secrets,
    segmentations,
    token_files,
)

PSEUDONYM_KEY_CONF = "spark.tillroll.pseudonymKey"

#: The sources that are crawled; all others count as curated.
CRAWLED = "^src[0-9]$"
#: Target weights by level of the source tree; a value without one has weight 1.
WEIGHTS = {
    "domain": {"crawl": 0.6, "curated": 0.4},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "source": {},
}
#: Tokens of the mixture as a part of all tokens, and how often a document may be used.
MIX_SHARE = 0.8
MIX_EPOCHS = 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_tree() -> dict[str, Column]:
    """Levels of the source tree: domain, language, source."""
    return {"domain": F.when(F.col("source").rlike(CRAWLED), "crawl").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}


def estimated_tokens() -> Column:
    """Four bytes of text count as one token."""
    return F.coalesce(F.ceil(F.octet_length("text") / 4), F.lit(0))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, by two-word shingles."""
    return near_texts.near_duplicates(spark, table(spark, folder, "documents"), shingle_words=2)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def text_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_spans(table(spark, folder, "documents"))


def text_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document, and whether the first decodes to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    encoded = docs.withColumn("segmentations", segmentations.segmented(model)("doc_id", "text"))
    back = segmentations.decoded(model)(F.get("segmentations", F.lit(0))["ids"])
    return encoded.select("doc_id", "segmentations", F.coalesce(back, F.lit("")).eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.languages(table(spark, folder, "documents"))


def text_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return licences.licences(table(spark, folder, "documents"))


def text_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal values replaced.

    The key is the setting ``spark.tillroll.pseudonymKey``. Without it a public key is
    used, and the pseudonyms can be undone by anyone who reads this file.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, "public key")
    return pseudonyms.pseudonymize(table(spark, folder, "documents"), key.encode())


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every embedding."""
    return near_vectors.near_vectors(spark, table(spark, folder, "embeddings"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, and each document's place in them."""
    return token_files.tokenized(spark, table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the weighted mixture, one row for each use."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "source", estimated_tokens().alias("n_tokens"))
    return mixing.mixed(spark, docs, source_tree(), WEIGHTS, F.col("n_tokens"), MIX_SHARE, MIX_EPOCHS)


def byte_pair_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    texts = byte_pairs.encoded_texts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the links between their tokens are."""
    found = alignments.aligned(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counted = alignments.with_link_counts(spark, found.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all conversations."""
    turns = table(spark, folder, "conversations")
    return prefix_trie.prefix_trie(spark, turns, turns)
