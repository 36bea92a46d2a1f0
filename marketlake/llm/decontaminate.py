"""Find benchmark passages in documents by a prefix-filtered join of word shingles.

A window of a benchmark item occurs in a document only if all its shingles do, so it is
enough to look for one of them. Shingles are ordered by how often the documents hold them,
and the documents are joined with each window's rarest shingle only. Its place in the window
and both lengths bound where the window may lie, and there the words themselves are compared.

Windows go to all tasks in blocks of at most WINDOWS_PER_BLOCK, so a benchmark of any size
needs bounded memory; every further block reads the documents once more.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import attach_groups, stored

SHINGLE = 3
WINDOWS_PER_BLOCK = 500_000

#: ASCII characters that are no letters or digits; listed one by one, they are matched fastest.
BETWEEN_WORDS = "[" + "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum()) + "]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def _shingle(words: str, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(width)])


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Every distinct window: window (its words), width (words in its shingles) and item_ids."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
    windows = items.where(F.size("words") > 0).select("item_id", "words", start.alias("start"))
    windows = windows.select("item_id", F.slice("words", F.col("start"), F.lit(size)).alias("window"))
    return windows.groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")).withColumn(
        "width", F.least(F.size("window"), F.lit(SHINGLE))
    )


def _window_shingles(windows: DataFrame, widths: list[int]) -> DataFrame:
    """The windows once per shingle, with its place and value."""
    rows = windows.withColumn("place", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("width"))))
    value = F.coalesce(*[F.when(F.col("width") == w, _shingle("window", F.col("place"), w)) for w in widths])
    return rows.withColumn("shingle", value)


def _blocks(rows: DataFrame, count: int) -> list[DataFrame]:
    """The rows in blocks by shingle, each small enough for every task."""
    blocks = -(-count // WINDOWS_PER_BLOCK) or 1
    return [F.broadcast(rows.where(F.pmod(F.hash("shingle"), F.lit(blocks)) == b)) for b in range(blocks)]


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, spans and item_ids.

    documents: doc_id, text; benchmark: item_id, text; other columns are ignored. An item's
    windows are its runs of `window` words, or all its words if they are fewer. spans lists
    where windows occur, as (first word, word after the last) from 0 on; n_hit counts the
    words inside any of them; item_ids lists the items, as sorted strings, that have any
    of these windows. A null or empty text has no words, an item without an id marks words
    but is not listed, rows of equal doc_id and text give one row, and an empty benchmark hits nothing.
    """
    windows = stored(_windows(benchmark, window), "benchmark-windows")
    sizes = windows.groupBy("width").agg(F.count("*").alias("n"), F.sum(F.size("window")).alias("shingles")).collect()
    widths = sorted(r.width for r in sizes) or [SHINGLE]

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_id"), words_of(F.col("text")).alias("words"))
    places = texts.select("doc_id", "text_id", "words", F.posexplode_outer("words").alias("at", "word"))
    shingles = [_shingle("words", F.col("at"), w) for w in widths]
    places = places.select("doc_id", "text_id", "words", "at", (F.explode(F.array(*shingles)) if len(widths) > 1 else shingles[0]).alias("shingle"))

    parts = _window_shingles(windows, widths)
    wanted = parts.select("shingle").distinct()
    counted = [places.select("shingle").join(b, "shingle").groupBy("shingle").agg(F.count("*").alias("n")) for b in _blocks(wanted, sum(r.shingles for r in sizes))]
    frequency = reduce(DataFrame.unionByName, counted)
    # A window with a shingle that no document holds occurs nowhere.
    rarest = parts.join(frequency, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "shingle")).alias("rarest"), F.first("item_ids").alias("item_ids")
    ).where("rarest.n > 0").select("window", "rarest.place", "rarest.shingle", "item_ids", F.xxhash64("item_ids").alias("items"))
    rarest = stored(rarest, "benchmark-prefixes")

    start = F.col("at") - F.col("place")
    occurs = (
        (F.col("shingle") == F.col("own_shingle")) & (start >= 0) & (start + F.size("window") <= F.size("words"))
        & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    )
    # Every document keeps its first row, whether a window occurs there or not.
    is_first = F.coalesce("at", F.lit(0)) == 0
    rows = []
    for block in _blocks(rarest, rarest.count()):
        own = block.withColumnRenamed("shingle", "own_shingle")
        found = places.join(F.broadcast(own), occurs, "left").where(is_first | F.col("window").isNotNull())
        span = F.when(F.col("window").isNotNull(), F.struct(start.alias("first"), (start + F.size("window")).alias("last")))
        rows.append(found.select("doc_id", "text_id", F.size("words").alias("n_words"), span.alias("span"), "items"))
    hits = reduce(DataFrame.unionByName, rows).groupBy("doc_id", "text_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.collect_set("items")).alias("sets"),
    )
    hits = stored(hits.withColumn("found", F.xxhash64("sets")), "benchmark-hits")

    # Many documents hold the same items, so each combination is listed once.
    combinations = hits.groupBy("found").agg(F.count("*").alias("documents"), F.any_value("sets").alias("sets"))
    items = rarest.select(F.col("items").alias("set"), "item_ids").distinct()
    listed = combinations.select("found", F.explode("sets").alias("set")).join(items, "set").groupBy("found").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")
    )
    listed = combinations.select("found", "documents").join(listed, "found", "left")
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("until")),
        lambda sum_, s: F.struct(
            (sum_["words"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], sum_["until"]))).alias("words"),
            F.greatest(s["last"], sum_["until"]).alias("until"),
        ),
    )
    return attach_groups(hits, listed, ["found"], "documents", "text_id").select(
        "doc_id", "n_words", covered["words"].cast("long").alias("n_hit"), "spans",
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
