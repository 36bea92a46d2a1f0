"""Quality classifier: a factorisation machine over hashed words and text structure.

The score of a document is w0 + sum(w_i x_i) + sum over pairs (v_i . v_j) x_i x_j. With
k factors the pair term is half of sum_f (sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2, so
scoring takes time in proportion to the document's distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_buffers, text_slices, word_hashes

WORD_BUCKETS = 1 << 12
FACTORS = 8
_letters = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_marks = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum()])
BYTE_CLASSES = np.stack([
    _letters, np.isin(np.arange(256), range(65, 91)), np.isin(np.arange(256), range(48, 58)),
    _marks & ~np.isin(np.arange(256), [44, 46]), np.arange(256) == 10, np.arange(256) > 127,
])
STATISTICS = len(BYTE_CLASSES) + 6
SIZE = WORD_BUCKETS + STATISTICS


class Features(NamedTuple):
    """Sparse rows: the features of row r are index/value[starts[r]:starts[r + 1]]."""

    starts: np.ndarray
    index: np.ndarray
    value: np.ndarray


class Model(NamedTuple):
    bias: float
    linear: np.ndarray
    factors: np.ndarray


def features(texts: pa.Array) -> Features:
    """Hashed words by share of the text, then length, word length, repetition and shares
    of letters, capitals, digits, marks, line ends and bytes beyond ASCII."""
    rows = len(texts)
    data, offsets = text_buffers(texts)
    words, starts = word_hashes(texts)
    n, n_bytes = np.diff(starts), np.diff(offsets)
    row = np.repeat(np.arange(rows), n)
    keys, counts = np.unique(row * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    own = keys // WORD_BUCKETS
    norm = np.sqrt(np.bincount(own, weights=counts.astype(float) ** 2, minlength=rows))
    again = np.bincount(row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])], minlength=rows)
    some, some_bytes = np.maximum(n, 1), np.maximum(n_bytes, 1)
    statistics = [np.log1p(n) / 5, n_bytes / some / 8, np.bincount(own, minlength=rows) / some, again / some,
                  np.bincount(own, weights=counts == 1, minlength=rows) / some, (n == 0).astype(float)]
    for kind in BYTE_CLASSES:
        sums = np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))
        statistics.append(np.sqrt((sums[offsets[1:]] - sums[offsets[:-1]]) / some_bytes))
    order = np.argsort(np.concatenate([own, np.repeat(np.arange(rows), STATISTICS)]), kind="stable")
    index = np.concatenate([keys % WORD_BUCKETS, np.tile(np.arange(WORD_BUCKETS, SIZE), rows)])[order]
    value = np.concatenate([counts / norm[own], np.stack(statistics, axis=1).ravel()])[order]
    return Features(np.concatenate(([0], np.cumsum(np.bincount(own, minlength=rows) + STATISTICS))), index, value)


def _forward(model: Model, x: Features) -> tuple[np.ndarray, np.ndarray]:
    """Raw scores and, for every row, the factors' weighted sums."""
    part = model.factors[x.index] * x.value[:, None]
    sums = np.add.reduceat(part, x.starts[:-1], axis=0)
    squares = np.add.reduceat(part**2, x.starts[:-1], axis=0)
    linear = np.add.reduceat(model.linear[x.index] * x.value, x.starts[:-1])
    return model.bias + linear + 0.5 * (sums**2 - squares).sum(axis=1), sums


def probabilities(model: Model, x: Features) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_forward(model, x)[0], -30, 30)))


def fit(x: Features, labels: np.ndarray, steps: int = 80, rate: float = 0.05, penalty: float = 1e-4, seed: int = 0) -> Model:
    """Minimise the log loss by full-batch steps of Adam.

    Without rows of both labels the model gives the share of label 1, 0.5 without rows.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = np.zeros((SIZE, FACTORS + 1))
    bias = np.array([np.log(share / (1 - share))])
    if len(np.unique(labels)) < 2:
        return Model(float(bias[0]), weights[:, 0], weights[:, 1:])
    weights[:, 1:] = np.random.default_rng(seed).normal(0, 0.05, (SIZE, FACTORS))
    row = np.repeat(np.arange(len(labels)), np.diff(x.starts))
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (bias, weights)]
    for step in range(1, steps + 1):
        raw, sums = _forward(Model(bias[0], weights[:, 0], weights[:, 1:]), x)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(labels)
        scaled = error[row] * x.value
        slope = penalty * weights
        slope[:, 0] += np.bincount(x.index, weights=scaled, minlength=SIZE)
        squares = np.bincount(x.index, weights=scaled * x.value, minlength=SIZE)
        for f in range(FACTORS):
            slope[:, f + 1] += np.bincount(x.index, weights=scaled * sums[row, f], minlength=SIZE) - weights[:, f + 1] * squares
        for p, g, (m, v) in zip((bias, weights), (np.array([error.sum()]), slope), state, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g**2 - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Model(float(bias[0]), weights[:, 0].copy(), weights[:, 1:].copy())


def train(documents: DataFrame, labels: DataFrame, most_rows: int = 3000) -> Model:
    """Fit on at most `most_rows` labelled documents, drawn evenly by a hash of doc_id.

    documents: doc_id, text. labels: doc_id, label (0, 1 or null: not labelled). Only
    these rows' features reach the Spark driver.
    """
    drawn = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            x = features(part.column("text"))
            rows = [[a.tobytes() for a in np.split(v, x.starts[1:-1])] for v in (x.index.astype("<i4"), x.value.astype("<f4"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), part.column("label").cast(pa.int32()), *(pa.array(r, pa.binary()) for r in rows)],
                names=["doc_id", "label", "index", "value"],
            )

    found = sorted(rows.mapInArrow(extract, "doc_id long, label int, index binary, value binary").collect())
    index = [np.frombuffer(r["index"], dtype="<i4") for r in found]
    value = [np.frombuffer(r["value"], dtype="<f4") for r in found]
    starts = np.cumsum([0, *map(len, index)])
    x = Features(starts, np.concatenate([np.zeros(0, int), *index]).astype(int), np.concatenate([np.zeros(0), *value]))
    return fit(x, np.array([r["label"] for r in found], dtype=float))


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """The documents' doc_id and score (0 to 1, higher: better), one row per row.

    Only `text` is read for the score; a null text scores as an empty one. An empty table
    gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = pa.array(probabilities(model, features(part.column("text"))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(documents: DataFrame, model: Model, least: float) -> DataFrame:
    """The documents, with all their columns, whose text scores at least `least`.

    The score is computed beside each row, so nothing is shuffled.
    """
    schema = documents.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(probabilities(model, features(part.column("text"))) >= least))

    return documents.mapInArrow(keep, schema)
