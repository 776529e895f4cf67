"""From raw documents to training shards: filter, deduplicate, mix and encode.

Every stage reads what the one before wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import exact_dedup, mixing, near_duplicates, pieces, quality_model
from starmart.session import new_run_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model does not reject; it learns from the labels in ``root``."""
    return quality_model.keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often and in the order in which training reads them."""
    return mixing.repeat_in_order(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with digests to verify them."""
    return pieces.encoded_digests(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root`` and return the last one's rows."""
    docs, out = spark.read.parquet(f"{root}/documents.parquet"), new_run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
