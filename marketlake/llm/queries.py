"""The operators applied to the tables of one source folder, each with its usual settings.

Every function takes (spark, source_dir) and returns a DataFrame. Tokenizer files are
looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fingerprint, quality, secret_scan, url_filter
from . import personal_data as personal_data_search
from .alignment import align_tokens
from .collocations import find_collocations
from .decontaminate import find_benchmark_text
from .exact_dedup import deduplicate
from .mixing import plan_mix
from .ngram_join import near_duplicates
from .packing import pack_documents

QUALITY_THRESHOLD = 0.7
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def word_tokenizer() -> str:
    """The content of the word tokenizer's file."""
    return _tokenizer_file("word_bpe_49k.json").decode()


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"), word_tokenizer(), 2048)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the document that stays of those with the same text."""
    return deduplicate(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes of every document."""
    return plan_mix(_table(spark, source_dir, "documents"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents whose five-word shingles agree to three quarters."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def _held_out(divisor: int) -> Column:
    """Whether the CRC-32 of doc_id as text leaves remainder 2; such rows are not learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == 2, F.lit(False))


def quality_model(spark: SparkSession, source_dir: str) -> quality.Model:
    """The classifier of `labels.quality`, learned without the held-out quarter."""
    labels = _table(spark, source_dir, "labels").where(~_held_out(4)).select("doc_id", F.col("quality").alias("label"))
    return quality.train(_table(spark, source_dir, "documents"), labels)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, and whether it reaches 0.7."""
    scores = quality.score_quality(_table(spark, source_dir, "documents"), quality_model(spark, source_dir))
    return scores.select(
        "doc_id", _held_out(4).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host, path and whether its URL is allowed."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents with their places."""
    return secret_scan.scan_secrets(_table(spark, source_dir, "documents"))


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it follows an edit of half the text."""
    return fingerprint.compare_edits(_table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document with its places."""
    return personal_data_search.find_personal_data(_table(spark, source_dir, "documents"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of benchmark items, and of which."""
    found = find_benchmark_text(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer correspond in every document."""
    return align_tokens(
        _table(spark, source_dir, "documents"), _tokenizer_file("byte_bpe_50k.json").decode(), _tokenizer_file("piece_bpe_32k.model")
    ).drop("groups")


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases per language whose words occur together most above chance."""
    return find_collocations(_table(spark, source_dir, "documents"))
