"""From raw documents to packed training sequences.

Toxic documents and those that fail the quality rules go, one document of each
group of near copies stays, and the rest is packed into windows. Every stage
works on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.llm import bpe, packing, quality, similarity, toxicity
from bedwatch.llm.storage import staged

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity below one half; the classifier learns from the labels table."""
    classifier = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = "toxicity_of_text"
    return toxicity.classify(docs, classifier, score).where(F.col(score) < TOXIC).drop(score)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.judge(docs).where("kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any if none has an id."""
    rows = staged(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")), "numbered")  # ids may repeat or be null
    groups = similarity.similar_groups(rows.select("doc_id", "row.text"))
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", F.col("doc_id").alias("number"))
    first = groups.join(rows.select("doc_id", order.alias("order")), "doc_id").groupBy("component_id").agg(F.min("order").alias("order"))
    return rows.join(first.select(F.col("order.number").alias("doc_id")), "doc_id", "left_semi").select("row.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, bpe.shared_vocabulary(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_quality),
    ("near_duplicates", keep_one_copy),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
