"""Prepare a document corpus for training a language model.

The stages drop low-quality documents, near-duplicates and documents that
contain benchmark passages, mask personal data, and encode the texts as tokens.
Each stage takes (spark, docs, tables_dir), and its result is written as Parquet
before the next one reads it.  All but the last return the columns of the
documents.  ``tables_dir`` also holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_pairs,
    decontamination,
    near_duplicates,
    personal_data,
    quality_rules,
)
from ledgerline.llm.storage import stored

SIMILAR_PERCENT = 80  # least Jaccard similarity of near-duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").selectExpr("doc_id", "quality AS label")
    return quality_rules.good_documents(docs, quality_rules.fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, least_percent=SIMILAR_PERCENT)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark items do not contaminate."""
    return decontamination.clean_of_benchmarks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with personal data masked; ``n_chars`` follows the text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents."""
    return byte_pairs.encode_documents(docs, byte_pairs.read_ranks())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
