"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last returns their segmentations. ``run`` writes every stage's result to
shared storage, so a failure never costs more than the stage it happens in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs, mixing, near_texts, quality, secrets, segmentations
from tillroll.llm.scratch import Scratch


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and the classifier."""
    judge = quality.verdict(quality.train(docs, jobs.table(spark, folder, "labels")))
    return docs.where(judge("text")["kept"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.

    Of rows that share a doc_id one is kept; rows without doc_id all stay.
    """
    classes = near_texts.near_duplicates(spark, docs).where("doc_id is not null")
    counted = classes.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    # Most documents are single and stay. Only the ids of the others are joined, so that
    # their table stays small enough to be broadcast, and the texts need no shuffle, for longer.
    others = Scratch(spark, "others").save(counted.where("n > 1 or not kept").select("doc_id", "kept"), "ids")
    single = docs.join(others, "doc_id", "left_anti")
    repeated = docs.join(others.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.union(repeated).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their text masked and n_chars counted again."""
    masked = secrets.masked(docs, secrets.ratio_table(secrets.samples(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents chosen so that the sources come near their target weights, each at most once."""
    chosen = mixing.mixed(spark, docs, jobs.source_tree(), jobs.WEIGHTS, jobs.estimated_tokens(), jobs.MIX_SHARE, epochs=1)
    return chosen.select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, lang and the sampled segmentations of each document."""
    encode = segmentations.segmented(jobs.tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", "source", "lang", encode("doc_id", "text").alias("segmentations"))


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("secret scan", without_secrets),
    ("source mixture", weighted_sources),
    ("segmentation", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    scratch = Scratch(spark, "pipeline")
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
