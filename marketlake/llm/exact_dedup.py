"""Exact deduplication against immutable snapshots.

A snapshot keeps one row per distinct text and, for each hash bucket, a static binary
fuse filter of its keys. A new batch is first grouped by itself; its distinct texts are
screened by the filters, and only those that pass go on to the exact buckets, where the
whole SHA-256 digest and the byte length must agree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import fuse
from .shared import attach_groups, free_names, stored

BUCKET_KEYS = 1 << 15
LEAST_BUCKETS = 64
NO_ID = -(2**63)
TEXT = ["text_sha256", "n_bytes"]


class Snapshot(NamedTuple):
    """entries: text_sha256, n_bytes, keep_id, copies, key, bucket. filters: bucket, filter."""

    entries: DataFrame
    filters: DataFrame
    buckets: int


def digests(documents: DataFrame) -> DataFrame:
    """doc_id (null: NO_ID), text_sha256 and n_bytes of each text with runs of white space as one space."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"), F.octet_length("text").alias("n_bytes")
    )


def group_batch(rows: DataFrame) -> DataFrame:
    """One row per distinct text of a batch with its smallest doc_id and number of rows."""
    return rows.groupBy(*TEXT).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _keyed(groups: DataFrame, buckets: int) -> DataFrame:
    keyed = groups.withColumn("key", F.xxhash64("text_sha256"))
    return keyed.withColumn("bucket", F.pmod("key", F.lit(buckets)))


def build_snapshot(groups: DataFrame) -> Snapshot:
    """Freeze the distinct texts of `group_batch` as a snapshot."""
    groups = stored(groups, "snapshot-texts")
    buckets = LEAST_BUCKETS
    while buckets * BUCKET_KEYS < groups.count():
        buckets *= 2
    entries = _keyed(groups, buckets)

    def one_filter(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": [key[0]], "filter": [fuse.build(rows["key"].to_numpy().view(np.uint64))]})

    filters = entries.select("bucket", "key").groupBy("bucket").applyInPandas(one_filter, "bucket long, filter binary")
    return Snapshot(entries, stored(filters, "snapshot-filters"), buckets)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The distinct texts of a batch that a snapshot may hold: all that it holds, and about
    1 in 256 of the others."""

    def passing(filters: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if filters.empty or rows.empty:
            return rows.iloc[:0]
        return rows[fuse.may_contain(filters["filter"].iloc[0], rows["key"].to_numpy().view(np.uint64))]

    keyed = _keyed(groups, snapshot.buckets)
    return snapshot.filters.groupBy("bucket").cogroup(keyed.groupBy("bucket")).applyInPandas(passing, keyed.schema)


def deduplicate(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    documents: doc_id, text; other columns are ignored. Texts are equal when they agree
    after each run of white space (U+0020, U+0009 to U+000D) became one space; a null
    text counts as empty. Of equal texts the smallest doc_id stays; a null doc_id counts
    as smaller than any other. Repeated rows of one doc_id and text are one document,
    though group_size counts each. The older half of the ids forms the snapshot and the
    newer half the batch screened against it; the result is the same for any division.
    """
    rows = stored(digests(documents).groupBy("doc_id", *TEXT).agg(F.count("*").alias("rows")), "digests")
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    middle = NO_ID if middle is None else middle
    weighted = lambda part: part.groupBy(*TEXT).agg(F.min("doc_id").alias("keep_id"), F.sum("rows").alias("copies"))
    snapshot = build_snapshot(weighted(rows.where(F.col("doc_id") <= middle)))
    batch = stored(weighted(rows.where(F.col("doc_id") > middle)), "batch-texts")
    known = stored(
        screen(batch, snapshot).select(*TEXT, F.col("copies").alias("more"))
        .join(snapshot.entries.select(*TEXT), TEXT), "known-texts"
    )
    groups = (
        snapshot.entries.join(known, TEXT, "left")
        .select(*TEXT, "keep_id", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("group_size"))
        .unionByName(batch.join(known, TEXT, "left_anti").withColumnRenamed("copies", "group_size"))
    )
    found = attach_groups(rows, stored(groups, "text-groups"), TEXT, "group_size", "doc_id")
    shown = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return found.select(
        shown("doc_id"), shown("keep_id"), "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents that `deduplicate` keeps, each once, with all their columns."""
    own_id, sha = free_names(documents, "_id", "_sha")
    keep = deduplicate(documents).where("kept").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias(own_id), F.col("text_sha256").alias(sha)
    )
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    tagged = documents.withColumn(own_id, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))).withColumn(
        sha, F.sha2(F.encode(text, "UTF-8"), 256)
    )
    return tagged.join(keep, [own_id, sha], "left_semi").dropDuplicates([own_id, sha]).drop(own_id, sha)
