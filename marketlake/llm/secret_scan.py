"""Find secrets in texts and drop false positives with a random forest.

Candidates are long runs of key characters. The forest reads their length, changes of
character kind, entropy, coverage by common words, path separators and the words beside
them, and learns from labelled findings.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stored

#: A long run of key characters, or whatever a word such as `password` is set to.
CANDIDATE = re.compile(
    r"(?:(?:[Pp]assword|PASSWORD|[Pp]asswd|[Ss]ecret|SECRET|[Tt]oken|TOKEN|[Kk]ey|KEY)[ \t]*[=:][ \t]*[\"']?(?P<value>[^\s\"',;]{6,}))"
    r"|(?<![A-Za-z0-9_+/.\-])(?P<run>[A-Za-z0-9_+/.\-]{16,})"
)
NEIGHBOURS = 16
BESIDE = 60
FINDING_SCHEMA = "doc_id long, start long, end long, candidate string, before string, features array<double>"
KINDS = {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "candidate": pa.string(), "before": pa.string(), "features": pa.list_(pa.float64())}


def common_words(documents: DataFrame, most: int = 1000) -> list[str]:
    """The commonest words of three to five letters over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist():
                found.update(w for w in text.lower().split() if 3 <= len(w) <= 5 and w.isalpha())
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode() for w in found], pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"]
            )

    counted = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counted.orderBy(F.desc("n"), "word").limit(most).collect()]


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def describe(candidate: str, before: str, after: str, dictionary: re.Pattern) -> list[float]:
    """The forest's features of one candidate between the text before and after it."""
    n = len(candidate)
    kinds = [_kind(c) for c in candidate]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / (n - 1)
    entropy = -sum(k / n * math.log2(k / n) for k in Counter(candidate).values())
    covered = sum(len(m) for m in dictionary.findall(candidate.lower())) / n
    beside = [0.0] * (2 * NEIGHBOURS)
    for at, words in ((0, re.findall(r"\w+", before)[-1:]), (NEIGHBOURS, re.findall(r"\w+", after)[:1])):
        for word in words:
            beside[at + zlib.crc32(word.lower().encode()) % NEIGHBOURS] = 1.0
    marks = [float(before.rstrip(" \"'")[-1:] in ("=", ":")), float(before[-1:] in ("\"", "'"))] if before else [0.0, 0.0]
    return [n, changes, entropy, covered, candidate.count("/"), candidate.count("."), *(kinds.count(k) / n for k in range(3)), *marks, *beside]


def find_candidates(documents: DataFrame, words: list[str]) -> DataFrame:
    """One row per candidate: doc_id, start, end (code points), candidate, before, features."""
    dictionary = re.compile("|".join(map(re.escape, sorted(words, key=len, reverse=True))) or "(?!)")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for m in CANDIDATE.finditer(text or ""):
                    start, end = m.span(m.lastgroup)
                    before, after = text[max(0, start - BESIDE) : start], text[end : end + BESIDE]
                    rows.append((doc_id, start, end, text[start:end], before[-20:], describe(text[start:end], before, after, dictionary)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(KINDS)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, KINDS.values(), strict=True)], names=list(KINDS))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, FINDING_SCHEMA)


def known_label(candidate: Column, before: Column) -> Column:
    """1 for formats that only secrets have and for assigned values that mix letters and
    digits, 0 for runs of letters and dots, else null."""
    assigned = before.rlike(r"(?i)(token|secret|password|passwd|key)\s*[=:]\s*[\"']?$")
    mixed = candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]")
    return F.when(candidate.rlike("^AKIA[A-Z0-9]{16}$") | (assigned & (mixed | candidate.rlike("^[0-9a-f]{16,}$"))), 1).when(
        candidate.rlike("^[A-Za-z.]+$"), 0
    )


def scan_secrets(documents: DataFrame, labelled=known_label, most_labelled: int = 20_000) -> DataFrame:
    """doc_id, start, end, candidate and score of every finding that the forest confirms.

    documents: doc_id, text; other columns are ignored. `labelled` gives a candidate's
    label from its text and the text before it, null where unknown; at most
    `most_labelled` findings of each label, drawn evenly by hash, train the forest. Without
    both labels no forest can be trained, and the findings labelled 1 are returned with a null score. Repeated rows give repeated
    findings; null or empty texts and an empty table give none.
    """
    found = stored(find_candidates(documents, common_words(documents)), "candidates")
    known = found.withColumn("label", labelled(F.col("candidate"), F.col("before")).cast("double"))
    draw = lambda label: known.where(F.col("label") == label).orderBy(F.xxhash64("candidate", "doc_id", "start"), "doc_id", "start").limit(most_labelled)
    sample = stored(draw(0).unionByName(draw(1)).select("label", "features"), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return known.where("label = 1").select("doc_id", "start", "end", "candidate", F.lit(None).cast("double").alias("score"))
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=20, maxDepth=6, seed=0).fit(
        sample.withColumn("vector", array_to_vector("features"))
    )
    # The copy leaves out the training summary: it holds the session, which cannot always be shipped to tasks.
    scored = forest.copy().transform(found.withColumn("vector", array_to_vector("features")))
    return scored.select("doc_id", "start", "end", "candidate", vector_to_array("probability")[1].alias("score")).where("score >= 0.5")
