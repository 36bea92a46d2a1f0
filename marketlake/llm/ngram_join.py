"""Similarity join of documents on their word shingles.

Shingles are ordered from rare to common by counts over the whole table. Two sets with a
Jaccard similarity of at least t must then share a shingle among the first
n - ceil(t n) + 1 of each, so only those prefixes are joined. Length, position and suffix
filters drop pairs that cannot reach t; each pair left is verified once on whole sets.

Documents with equal sets are one class throughout. Candidates are proposed in two
steps: first each class against the two that share a shingle with it at the lowest
position, then every pair that is still in different components. Pairs inside a component
need no verification, so a large group of near copies costs a few pairs per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shared import attach_groups, free_names, stored
from .words import mix, shingle_hashes, text_slices, word_hashes

NO_ID = -(2**63)
COUNTERS = 1 << 20
COUNTER_PIECES = 64
PROFILE_BITS = 9
BROADCAST_IDS = 2_000_000
LEAST_PARTS = 128
TEXT_BYTES_PER_PART = 16 << 20
SMALL_GROUP = 64
ENTRY = np.dtype([("shingle", "<u8"), ("class", "<i8"), ("size", "<i4"), ("position", "<i4")])
DOC_SCHEMA = "doc_id long, n_shingles long, class long, profile binary, piece int, counts binary"


def _class_of(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 2 ** PROFILE_BITS hash ranges, 255 at most."""
    ranges = (shingles >> np.uint64(64 - PROFILE_BITS)).astype(np.int64)
    return np.minimum(np.bincount(ranges, minlength=1 << PROFILE_BITS), 255).astype(np.uint8).tobytes()


def _describe(n: int):
    """Class, size and profile of each document, then the task's shingle counts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in text_slices(batches):
            rows = []
            words, starts = word_hashes(batch.column("text"))
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), shingle_hashes(words, starts, n), strict=True):
                np.add.at(counts, (own & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
                rows.append((doc_id, len(own), _class_of(own), _profile(own), None, None))
            yield _batch(rows)
        pieces = counts.astype("<i8").reshape(COUNTER_PIECES, -1)
        yield _batch([(None, None, None, None, k, piece.tobytes()) for k, piece in enumerate(pieces)])

    return describe


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    names = ["doc_id", "n_shingles", "class", "profile", "piece", "counts"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _rarity(described: DataFrame) -> np.ndarray:
    """For each counter a rank that grows with its count, in the top 16 bits."""

    def total(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c, dtype="<i8") for c in rows["counts"])
        return pd.DataFrame({"piece": [key[0]], "counts": [counts.astype("<i8").tobytes()]})

    counted = described.where("piece is not null").select("piece", "counts")
    pieces = sorted(counted.groupBy("piece").applyInPandas(total, "piece int, counts binary").collect())
    if not pieces:
        return np.zeros(COUNTERS, dtype=np.uint64)
    counts = np.concatenate([np.frombuffer(p.counts, dtype="<i8") for p in pieces])
    return (np.log2(counts + 1.0) * 1000).astype(np.uint64) << np.uint64(48)


def _prefixes(n: int, percent: int, rarity, parts: int):
    """The prefix of each class, once per task, packed by the part its shingles belong to."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, seen = rarity.value, set()
        for batch in text_slices(batches):
            found = []
            words, starts = word_hashes(batch.column("text"))
            for own in shingle_hashes(words, starts, n):
                size = len(own)
                if not size or (name := _class_of(own)) in seen:
                    continue
                seen.add(name)
                length = size - -(-percent * size // 100) + 1
                order = ranks[(own & np.uint64(COUNTERS - 1)).astype(np.int64)] | own >> np.uint64(16)
                entry = np.empty(length, dtype=ENTRY)
                entry["shingle"] = own[np.argsort(order, kind="stable")[:length]]
                entry["class"], entry["size"], entry["position"] = name, size, np.arange(length)
                found.append(entry)
            if found:
                entries = np.concatenate(found)
                part = (entries["shingle"] % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                own_parts, first = np.unique(part[order], return_index=True)
                packed = [e.tobytes() for e in np.split(entries[order], first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(own_parts), pa.array(packed, pa.binary())], names=["part", "entries"])

    return prefixes


def _can_reach(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Length and position filters for entries of one shingle."""
    n, m = x["size"].astype(np.int64), y["size"].astype(np.int64)
    shared = -(-percent * (n + m) // (100 + percent))
    length = 100 * np.minimum(n, m) >= percent * np.maximum(n, m)
    return length & (np.minimum(n - x["position"], m - y["position"]) >= shared) & (x["class"] != y["class"])


def _pairs(x: np.ndarray, y: np.ndarray) -> pd.DataFrame:
    pairs = np.stack([np.minimum(x["class"], y["class"]), np.maximum(x["class"], y["class"])], axis=1)
    pairs = np.unique(pairs, axis=0) if len(pairs) else pairs.reshape(0, 2)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def _shared_entries(rows: pd.DataFrame) -> np.ndarray:
    """Entries of shingles that at least two classes have, by shingle and position."""
    entries = np.frombuffer(b"".join(rows["entries"]), dtype=ENTRY)
    entries = entries[np.lexsort((entries["class"], entries["position"], entries["shingle"]))]
    same = (entries["shingle"][1:] == entries["shingle"][:-1]) & (entries["class"][1:] == entries["class"][:-1])
    entries = entries[np.concatenate(([True], ~same))]  # a class has one position for a shingle
    again = entries["shingle"][1:] == entries["shingle"][:-1]
    return entries[np.concatenate((again, [False])) | np.concatenate(([False], again))]


def _first_pairs(percent: int):
    def first_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        entries = np.frombuffer(b"".join(rows["entries"]), dtype=ENTRY)
        if not len(entries):
            return _pairs(entries, entries)
        starts = np.flatnonzero(np.concatenate(([True], entries["shingle"][1:] != entries["shingle"][:-1])))
        group = np.repeat(starts, np.diff(np.append(starts, len(entries))))
        leaders = np.concatenate([entries[group], entries[group + 1]])
        others = np.concatenate([entries, entries])
        fit = _can_reach(leaders, others, percent)
        return _pairs(leaders[fit], others[fit])

    return first_pairs


def _cross_pairs(percent: int):
    """All pairs of a shingle whose classes are in different components."""

    def cross_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["shingle", "component"], kind="stable")
        entries = np.empty(len(rows), dtype=ENTRY)
        for name in ("class", "size", "position"):
            entries[name] = rows[name]
        group, component = rows["shingle"].to_numpy(), rows["component"].to_numpy()
        size = rows.groupby("shingle")["class"].transform("size").to_numpy()
        left, right = [], []

        def take(i: np.ndarray, j: np.ndarray) -> None:
            fit = (component[i] != component[j]) & _can_reach(entries[i], entries[j], percent)
            left.append(i[fit])
            right.append(j[fit])

        small = np.flatnonzero(size <= SMALL_GROUP)
        for step in range(1, SMALL_GROUP):
            i, j = small[:-step], small[step:]
            near = group[i] == group[j]
            if not near.any():
                break
            take(i[near], j[near])
        large = np.flatnonzero(size > SMALL_GROUP)
        for own in np.split(large, np.flatnonzero(np.diff(group[large])) + 1) if len(large) else []:
            names, counts = np.unique(component[own], return_counts=True)
            outside = own[component[own] != names[counts.argmax()]]
            for i in outside:
                take(np.full(len(own), i), own)
        if not left:
            return _pairs(entries[:0], entries[:0])
        return _pairs(entries[np.concatenate(left)], entries[np.concatenate(right)])

    return cross_pairs


def _sets(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches):
            words, starts = word_hashes(batch.column("text"))
            own = {name: s for s in shingle_hashes(words, starts, n) if len(s) and (name := _class_of(s)) not in seen}
            seen.update(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()), pa.array([s.tobytes() for s in own.values()], pa.binary())], names=["class", "shingles"]
            )

    return sets


def _verified(pairs: DataFrame, classes: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose sets reach the similarity, after the suffix filter.

    A profile counts a set's shingles by hash range. The differences between two profiles
    add up to at most the number of shingles that only one set has.
    """

    def likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profile = lambda c: np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, 1 << PROFILE_BITS).astype(np.int16)
            apart = np.abs(profile("p_a") - profile("p_b")).sum(axis=1, dtype=np.int64)
            both = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            yield batch.select(["a", "b", "d_a", "d_b"]).filter(pa.array((100 + percent) * (both - apart) >= 2 * percent * both))

    side = lambda c: classes.select(
        F.col("class").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("profile").alias(f"p_{c}"), F.col("doc_id").alias(f"d_{c}")
    )
    likely = stored(
        pairs.distinct().join(side("a"), "a").join(side("b"), "b").mapInArrow(likely_pairs, "a long, b long, d_a long, d_b long"),
        "likely-pairs",
    )
    wanted = stored(likely.select(F.explode(F.array("d_a", "d_b")).alias("doc_id")).distinct(), "wanted-texts")
    # Up to a known size the ids go to the texts; beyond it texts and ids are shuffled.
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    sets = stored(rows.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(_sets(n), "class long, shingles binary"), "sets")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = []
            for x, y in zip(batch.column("s_a").to_pylist(), batch.column("s_b").to_pylist(), strict=True):
                x, y = np.frombuffer(x, dtype="<u8"), np.frombuffer(y, dtype="<u8")
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                fit.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(fit, pa.bool_()))

    of = lambda c: sets.select(F.col("class").alias(c), F.col("shingles").alias(f"s_{c}"))
    return likely.select("a", "b").join(of("a"), "a").join(of("b"), "b").mapInArrow(linked, "a long, b long")


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    documents: doc_id, text; other columns are ignored. A document's set holds its
    distinct runs of n lower-cased words, or its whole word sequence if it has fewer. Two
    documents link when their sets' intersection is at least `percent` hundredths of
    their union; component_id is the smallest doc_id reachable by links. A text without
    words, or a null text, has an empty set and no links. A null doc_id counts as smaller
    than any other. Repeated rows each keep their row; an empty table gives no rows.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    described = stored(rows.mapInArrow(_describe(n), DOC_SCHEMA), "described")
    members = described.where("piece is null").select("doc_id", "n_shingles", "class", "profile")
    classes = stored(
        members.where("n_shingles > 0").groupBy("class").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
            F.first("profile").alias("profile"), F.count("*").alias("copies"),
        ), "classes",
    )
    shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(LEAST_PARTS, shingles * 6 // TEXT_BYTES_PER_PART)
    rarity = documents.sparkSession.sparkContext.broadcast(_rarity(described))

    def shared(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        entries = _shared_entries(group)
        return pd.DataFrame({"part": [key[0]], "entries": [entries.tobytes()]})

    packed = rows.select("text").mapInArrow(_prefixes(n, percent, rarity, parts), "part int, entries binary")
    entries = stored(packed.groupBy("part").applyInPandas(shared, "part int, entries binary"), "prefixes")
    by_part = lambda f: lambda frames: (f(frame) for frame in frames)
    links = stored(
        _verified(entries.mapInPandas(by_part(_first_pairs(percent)), "a long, b long"), classes, rows, n, percent), "first-links"
    )
    labels = connected_components(links)

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, own in zip(frame["part"], frame["entries"], strict=True):
                own = np.frombuffer(own, dtype=ENTRY)
                yield pd.DataFrame({name: own[name].astype(np.int64) for name in ENTRY.names} | {"part": part})

    flat = entries.mapInPandas(unpack, "shingle long, class long, size long, position long, part int")
    labelled = flat.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class")
    )
    more = labelled.groupBy("part").applyInPandas(_cross_pairs(percent), "a long, b long")
    more = stored(more.distinct().join(links, ["a", "b"], "left_anti"), "cross-pairs")
    links = links.unionByName(_verified(more, classes, rows, n, percent))
    labels = connected_components(links).withColumnRenamed("node", "class")

    named = classes.join(labels, "class", "left").withColumn("component", F.coalesce("component", "class"))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = stored(named.join(lowest, "component").select("class", "copies", "component_id"), "class-components")
    found = attach_groups(members.where("n_shingles > 0").drop("profile"), groups, ["class"], "copies", "doc_id")
    alone = members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    shown = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return found.select("doc_id", "n_shingles", "component_id").unionByName(alone).select(
        shown("doc_id"), "n_shingles", shown("component_id")
    )


def keep_one_of_each(documents: DataFrame, **settings) -> DataFrame:
    """The documents with all their columns, one of each component: the smallest doc_id."""
    (own_id,) = free_names(documents, "_id")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = near_duplicates(documents, **settings).where(first).select(F.coalesce("doc_id", F.lit(NO_ID)).alias(own_id)).distinct()
    tagged = documents.withColumn(own_id, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    return tagged.join(kept, own_id, "left_semi").drop(own_id)
