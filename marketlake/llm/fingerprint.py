"""Lempel-Ziv fingerprints: minimum hashes of the phrases a text is parsed into.

The parse takes the shortest phrase that it has not met yet, again and again. Texts that
would compress well together share phrases, so the share of equal minimum hashes is a
likeness of that kind. `compare_edits` measures it for an edit of known size: the last half of a
text replaced from the document that follows.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix

HASHES = 128
PHRASES_AT_ONCE = 1 << 13
LEAST_PARTS = 64
TEXT_BYTES_PER_PART = 64 << 20
NO_ID = -(2**63)
_seeds = mix(np.arange(1, 2 * HASHES + 1))
FACTORS, SHIFTS = (_seeds[:HASHES] | np.uint64(1)).astype(np.uint32), _seeds[HASHES:].astype(np.uint32)


def phrases(text: str) -> np.ndarray:
    """48-bit hashes of the distinct phrases of a text's UTF-8 bytes."""
    seen: set[int] = set()
    add, phrase = seen.add, 1
    for byte in text.encode():
        phrase = (phrase * 257 + byte) & 0xFFFFFFFFFFFF
        if phrase not in seen:
            add(phrase)
            phrase = 1
    return np.fromiter(seen, dtype=np.uint64, count=len(seen))


def signature(text: str) -> np.ndarray:
    """The smallest value of each of HASHES hash functions over the phrases."""
    own = (mix(phrases(text)) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(own), PHRASES_AT_ONCE):
        hashed = own[at : at + PHRASES_AT_ONCE, None] * FACTORS + SHIFTS
        np.minimum(lowest, hashed.min(axis=0), out=lowest)
    return lowest


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def _shown(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u2").tobytes()).decode()


def edited(text: str, other: str) -> str:
    """The last half of `text`, rounded down, replaced by as much of the start of `other`."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


COLUMNS = {
    "doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
}


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by part, largest doc_id first; the row from another part that ends each
    part is only compared with."""
    before = None
    for batch in batches:
        rows = []
        for part, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if guest and (before is None or before[0] != part):
                continue
            own = signature(text)
            if before and before[0] == part:
                _, last_id, last, signed = before
                changed = edited(last, text)
                new = signature(changed)
                rows.append((
                    None if last_id == NO_ID else last_id, len(last), hashlib.sha256(changed.encode()).hexdigest(),
                    _shown(signed), _shown(new), likeness(signed, new), likeness(signed, own),
                ))
            before = None if guest else (part, doc_id, text, own)
        columns = zip(*rows, strict=True) if rows else [[]] * len(COLUMNS)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, COLUMNS.values(), strict=True)], names=list(COLUMNS))


def compare_edits(documents: DataFrame) -> DataFrame:
    """One row per document with its fingerprint, that of its edited text, and likenesses.

    documents: doc_id, text; other columns are ignored and a null text counts as empty.
    The next document is that with the next smaller doc_id, after the last one the first;
    rows of one doc_id follow by a hash of their text, and a null doc_id comes last. Texts
    are dealt to parts by ranges of doc_id once; the first row of each part is also sent
    to the part before it. An empty table gives no rows.
    """
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // TEXT_BYTES_PER_PART)
    cuts = rows.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 100 * parts)).first()[0] or []
    splits = [-float("inf"), *sorted({float(c) for c in cuts}), float("inf")]
    if len(splits) > 2:
        cut = Bucketizer(splits=splits, inputCol="at", outputCol="part")
        placed = cut.transform(rows.withColumn("at", F.col("doc_id").cast("double"))).drop("at")
    else:
        placed = rows.withColumn("part", F.lit(0.0))
    placed = placed.withColumn("part", F.col("part").cast("int"))
    heads = sorted(placed.groupBy("part").agg(F.max("doc_id").alias("doc_id")).collect(), reverse=True)
    guests = [(head.doc_id, heads[k - 1].part) for k, head in enumerate(heads)]  # the first follows the last part
    # One row per part, whatever the size of the corpus.
    to = documents.sparkSession.createDataFrame(guests, "doc_id long, guest_of int")
    sent = placed.join(F.broadcast(to), "doc_id", "left").withColumn(
        "to", F.explode(F.filter(F.array(F.struct(F.col("part"), F.lit(False).alias("guest")),
                                         F.struct(F.col("guest_of").alias("part"), F.lit(True).alias("guest"))), lambda t: t.part.isNotNull()))
    ).select("to.part", "to.guest", "doc_id", "text")
    ordered = sent.repartition(parts, "part").sortWithinPartitions("part", "guest", F.desc("doc_id"), F.xxhash64("text"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(_compare, schema)
