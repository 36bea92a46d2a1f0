"""Prepare a document table for training: filter by quality, drop exact and near copies,
mix sources to target weights and pack the result into sequences.

Each stage takes (spark, docs, source_dir) and works on all rows that the stage before it
kept. `run` writes every stage's result as Parquet, reads it again for the next one and deletes
what no later stage needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import queries
from marketlake.llm.exact_dedup import drop_copies
from marketlake.llm.mixing import mix_documents
from marketlake.llm.ngram_join import keep_one_of_each
from marketlake.llm.packing import pack_documents
from marketlake.llm.quality import keep_good
from marketlake.llm.shared import release, stored_alone

#: A filter should not lose clean documents, so it rejects only what is likelier bad than good.
LEAST_QUALITY = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier does not reject."""
    return keep_good(docs, queries.quality_model(spark, source_dir), LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of equal texts."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each component of documents with similar shingles."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw documents so that sources reach their target weights; some rows come twice."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every drawn document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(docs, queries.word_tokenizer(), 2048)


STAGES = [
    ("quality classifier", filter_quality),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = stored_alone(lambda stage=stage, docs=docs: stage(spark, docs, source_dir), name.replace(" ", "-"))
        release(docs)
        docs = kept
    return docs
