"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Each stage takes the documents that the one before it kept and decides on all
of them. Stages run one after the other, each written as Parquet, so a lost
executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heldout.llm import byte_pairs, mixing, near_copies, quality, toxicity
from heldout.llm.scratch import Scratch


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are mostly toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that mostly repeat themselves, are very short or full of symbols."""
    return quality.drop_repetitive(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return mixing.repeat_to_weights(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its source."""
    codec = byte_pairs.BytePairCodec(spark, byte_pairs.default_ranks())
    return docs.select("doc_id", "source", codec.encode("text").alias("token_ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_repetitive),
    ("near copies", without_near_copies),
    ("source mixing", mixed),
    ("byte pair encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns doc_id, source and token_ids."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        scratch.drop(before)
    return docs
