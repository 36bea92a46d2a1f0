"""Phrases whose words occur together more often than apart, from suffix trees built in parts.

The words that follow each place of a text, five at most, are its suffix. A suffix tree over
all of them counts every phrase: a node's count is the total of the leaves below it. The tree
is cut by prefixes into subtrees that need nothing of each other. A prefix starts with two
words and gets longer while more suffixes share it than a task may hold; prefixes are then
grouped until a group reaches that budget, and each group's subtrees are built in one task.

Words and pairs below the least count are found first and end a suffix. Tasks know them by
bit tables of fixed size, which may let rare ones pass but never stop a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import attach_groups, stored
from .words import Numbered, mix, span_hashes, spans_at, text_buffers, text_slices, word_spans

LONGEST = 5
#: Suffixes of one group of subtrees; a suffix takes 40 bytes, and sorting needs a few times that.
BUDGET = 2_000_000
HELD_KEYS = 3_000_000
TABLE_BITS = 24
BUCKET_BITS = 16
SHARES = 64
#: Parts in which a task merges counts and builds subtrees, so that copies stay small beside what it holds.
PARTS = 16
BREAKS, SEPARATORS = np.zeros((2, 256), dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS[:] = BREAKS
SEPARATORS[[0x20, 0x09]] = True


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], list[bytes]], np.ndarray]:
    """Keys of all words, each of its own language; whether the next word follows in the same
    piece; a function that spells the words at given places; and each word's row."""
    data, offsets = text_buffers(batch.column("text"))
    first, last = word_spans(data, offsets, SEPARATORS)
    row = np.searchsorted(offsets, first, side="right") - 1
    languages = batch.column("language").to_numpy().view(np.uint64)
    breaks = np.concatenate(([0], np.cumsum(BREAKS[data])))
    follows = np.zeros(len(first), dtype=bool)
    follows[:-1] = (row[1:] == row[:-1]) & (breaks[first[1:]] == breaks[last[:-1]])
    return mix(span_hashes(data, first, last) ^ languages[row]), follows, lambda at: spans_at(data, first[at], last[at]), row


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of a prefix with one more word."""
    return mix(prefix * np.uint64(3) + word)


def _passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - TABLE_BITS)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A bit for each range of keys that has any; 2 MB whatever the number of keys."""
    at = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    found = keys.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - TABLE_BITS}) & 63 as int))")).alias("bits"))
    table = np.zeros(1 << TABLE_BITS - 6, dtype=np.int64)
    for r in found.collect():
        table[r.at] = r.bits
    return table.view(np.uint64)


def _merged(held: list[list[np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns of all lists, each sorted by its distinct keys, with one row per key; one range of keys at a time."""
    bounds = np.arange(1, PARTS, dtype=np.uint64) * np.uint64((1 << 64) // PARTS)
    cuts = [[0, *np.searchsorted(h[0], bounds).tolist(), len(h[0])] for h in held]
    for k in range(PARTS):
        own = [[c[at[k] : at[k + 1]] for c in h] for h, at in zip(held, cuts, strict=True)]
        keys, n, *rest = (np.concatenate(c) for c in zip(*own, strict=True))
        order = np.argsort(keys)
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), dtype=bool), keys[order][1:] != keys[order][:-1])))
        totals = np.add.reduceat(n[order], first) if len(first) else n
        arrays = [keys[order[first]].view(np.int64), totals, *(c[order[first]].view(np.int64) for c in rest)]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=names)


def _counted(texts: DataFrame, keys_of: Callable, columns: list[str]) -> DataFrame:
    """key, n and `columns` of the distinct keys that `keys_of` finds in batches of texts."""
    names = ["key", "n", *columns]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in text_slices(batches):
            keys, *rest = keys_of(batch)
            distinct, at, n = np.unique(keys, return_index=True, return_counts=True)
            held.append([distinct, n, *(c[at] for c in rest)])
            if sum(len(h[0]) for h in held) > HELD_KEYS:
                yield from _merged(held, names)
                held = []
        if held:
            yield from _merged(held, names)

    rows = texts.mapInArrow(count, ", ".join(f"{c} long" for c in names))
    return rows.groupBy("key").agg(F.sum("n").alias("n"), *[F.any_value(c).alias(c) for c in columns])


def _suffixes(words: np.ndarray, follows: np.ndarray, pairs: np.ndarray | None) -> np.ndarray:
    """One row of LONGEST words per place whose first pair passes; 0 after a suffix ends."""
    goes_on = follows.copy()
    goes_on[:-1] &= _passes(pairs, _longer(words[:-1], words[1:]))
    at = np.flatnonzero(goes_on)
    rows = np.zeros((len(at), LONGEST), dtype=np.uint64)
    rows[:, 0] = words[at]
    alive = np.ones(len(at), dtype=bool)
    for k in range(1, LONGEST):
        alive = alive & goes_on[np.minimum(at + k - 1, len(words) - 1)]
        rows[alive, k] = words[at[alive] + k]
    return rows


def _prefixes(rows: np.ndarray, heavy: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Key and length of each suffix's prefix: two words, and one more after each heavy prefix."""
    key, length = _longer(rows[:, 0], rows[:, 1]), np.full(len(rows), 2)
    for depth, keys in enumerate(heavy, 2):
        more = (length == depth) & np.isin(key, keys)
        key[more], length[more] = _longer(key[more], rows[more, depth]), depth + 1
    return key, length


def _nodes(rows: np.ndarray, top: int, least: int) -> pd.DataFrame:
    """Nodes from depth `top` on with at least `least` leaves, of the subtrees of these suffixes."""
    rows = rows[np.lexsort(rows.T[::-1])]
    new, found = np.ones(len(rows), dtype=bool), []
    new[1:] = (rows[1:, : top - 1] != rows[:-1, : top - 1]).any(axis=1)
    for depth in range(top, LONGEST + 1):
        new[1:] |= rows[1:, depth - 1] != rows[:-1, depth - 1]
        first = np.flatnonzero(new)
        leaves = np.diff(np.append(first, len(rows)))
        kept = (leaves >= least) & (rows[first, depth - 1] != 0)
        found.append(pd.DataFrame({"phrase": pd.Series(rows[first[kept], :depth].view(np.int64).tolist(), dtype=object), "n": leaves[kept]}))
    return pd.concat(found)


def _trees(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Nodes of all subtrees of one group. Subtrees of one first word are built together, a part of the words at a time."""
    found = []
    for top, own in rows.groupby("top"):
        suffixes = [np.frombuffer(b, dtype=np.uint64).reshape(LONGEST, -1) for b in own["suffixes"]]
        for part in range(PARTS):
            some = np.concatenate([s[:, s[0] % np.uint64(PARTS) == part] for s in suffixes], axis=1)
            found.append(_nodes(some.T, int(top), least))
    return pd.concat(found)


def phrase_counts(texts: DataFrame, pairs: DataFrame, least: int, budget: int) -> DataFrame:
    """phrase (keys of two to LONGEST words) and n of all phrases with at least `least` occurrences.

    texts: language, text; pairs: key and n of the pairs of words that occur as often.
    """
    table = _bit_table(pairs)
    prefixes, heavy, nodes = pairs.select("key", "n"), [], []
    level = prefixes
    for depth in range(3, LONGEST + 1):
        # One in `budget` suffixes has a heavy prefix of its own at most, so the list stays short.
        keys = [r.key for r in level.where(F.col("n") > budget).select("key").collect()]
        if not keys:
            break
        heavy.append(np.array(keys, dtype=np.int64).view(np.uint64))

        def longer(batch: pa.RecordBatch, heavy: list = list(heavy), depth: int = depth) -> list[np.ndarray]:
            rows = _suffixes(*_words(batch)[:2], table)
            key, length = _prefixes(rows, heavy)
            return [key[length == depth], *rows[length == depth, :depth].T]

        names = [f"w{k}" for k in range(depth)]
        counts = stored(_counted(texts, longer, names), "long-prefixes")
        nodes.append(counts.groupBy(*names[:-1]).agg(F.sum("n").alias("n")).select(F.array(*names[:-1]).alias("phrase"), "n"))
        level = counts.where(F.col(names[-1]) != 0)
        if depth == LONGEST:
            nodes.append(level.select(F.array(*names).alias("phrase"), "n"))
        else:
            prefixes = prefixes.unionByName(level.select("key", "n"))

    totals = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    bucket = F.shiftrightunsigned("key", 64 - BUCKET_BITS).alias("bucket")
    for r in prefixes.where(F.col("n") <= budget).groupBy(bucket).agg(F.sum("n").alias("n")).collect():
        totals[r.bucket] = r.n
    group_of = np.cumsum(totals) // budget

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = _suffixes(*_words(batch)[:2], table)
            key, length = _prefixes(rows, heavy)
            # Prefixes that have ended, or are whole phrases, are counted already.
            open_ = (length < LONGEST) & (rows[np.arange(len(rows)), length - 1] != 0)
            rows, key, length = rows[open_], key[open_], length[open_]
            order = np.lexsort((length, key))
            group, length, rows = group_of[(key[order] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)], length[order], rows[order]
            for top in range(2, 2 + len(heavy) + 1):
                own_group, own = group[length == top], rows[length == top]
                names, first = np.unique(own_group, return_index=True)
                columns = [names, np.full(len(names), top), [part.T.tobytes() for part in np.split(own, first[1:])][: len(names)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["group", "top", "suffixes"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return _trees(rows, least)

    trees = texts.mapInArrow(send, "group long, top long, suffixes binary").groupBy("group").applyInPandas(build, "phrase array<long>, n long")
    return reduce(DataFrame.unionByName, nodes, trees).where(F.col("n") >= least)


def _spelled(texts: DataFrame, words: DataFrame) -> DataFrame:
    """key, word: the words' spelling with A-Z in lower case."""
    table = _bit_table(words)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Numbered()
        for batch in text_slices(batches):
            keys, _, spelling, _ = _words(batch)
            at = np.flatnonzero(_passes(table, keys))
            at = at[seen.number(keys[at])[1]]
            yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), pa.array([w.lower().decode() for w in spelling(at)], pa.string())], names=["key", "word"])

    return texts.mapInArrow(spell, "key long, word string").groupBy("key").agg(F.any_value("word").alias("word")).join(words.select("key"), "key")


def find_collocations(documents: DataFrame, most: int = 2000, least: int = 100, budget: int = BUDGET) -> DataFrame:
    """The best `most` phrases per language: lang, rank, phrase, a, l, r, n and score.

    documents: lang, text; other columns are ignored, a null lang counts as `und` and a null
    text as empty. Words are lower-cased in A-Z and end at spaces and tabs; phrases of two to
    five words do not cross punctuation or line ends. Of phrases that occur at least `least`
    times, a is the count, n counts the language's words, and l and r are the counts of both
    parts at the cut where 1000 * a * n / (l * r), rounded down, is lowest: the score. A phrase
    that only ever occurs inside a longer one is left out. Ties go to the higher count, then
    to the phrase that sorts first. Repeated rows count as often as they occur; an empty
    table gives no rows. `budget` is how many suffixes one task may hold.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.select(F.xxhash64(lang).alias("language"), "text")

    def words_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        keys, _, _, row = _words(batch)
        return [keys, batch.column("language").to_numpy()[row]]

    counts = stored(_counted(texts, words_of, ["language"]), "word-counts")
    words = stored(counts.where(F.col("n") >= least), "frequent-words")
    frequent = _bit_table(words)

    def pairs_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        keys, follows = _words(batch)[:2]
        known = _passes(frequent, keys)
        both = follows[:-1] & known[:-1] & known[1:]
        return [_longer(keys[:-1][both], keys[1:][both])]

    pairs = stored(_counted(texts, pairs_of, []).where(F.col("n") >= least), "frequent-pairs")
    phrases = stored(phrase_counts(texts, pairs, least, budget), "phrases")

    ends = F.explode(F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)")))
    inside = phrases.where(F.size("phrase") > 2).select(ends.alias("phrase"), "n").distinct()
    single = words.select(F.array("key").alias("part"), "n", "language")
    parts = single.unionByName(phrases.select(F.col("phrase").alias("part"), "n"), allowMissingColumns=True)
    cuts = phrases.join(inside, ["phrase", "n"], "left_anti").select("phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k"))
    cuts = cuts.join(parts.select(F.col("part").alias("left"), F.col("n").alias("l"), "language"), F.expr("slice(phrase, 1, k)") == F.col("left"))
    cuts = cuts.join(parts.select(F.col("part").alias("right"), F.col("n").alias("r")), F.expr("slice(phrase, k + 1, size(phrase) - k)") == F.col("right"))
    # The first word alone is the left part of the first cut, and it has the language.
    cuts = cuts.groupBy("phrase", "a").agg(F.max("language").alias("language"), F.collect_list(F.struct("k", "l", "r")).alias("cuts"))
    sizes = counts.groupBy("language").agg(F.sum("n").alias("n")).join(documents.select(lang.alias("lang"), F.xxhash64(lang).alias("language")).distinct(), "language")
    exact = lambda c: f"cast({c} as decimal(19, 0))"
    scored = attach_groups(cuts, sizes, ["language"], "n", "phrase").withColumn(
        "cut", F.array_min(F.expr(f"transform(cuts, c -> struct(({exact('1000')} * a * n) div ({exact('c.l')} * {exact('c.r')}) as score, c.k as k, c.l as l, c.r as r))"))
    )
    # Only phrases that can be among the best are spelled; all that tie for the last place stay till then.
    # Many tasks first find the best of their share, so one task never sorts a whole language.
    order = [F.desc("cut.score"), F.desc("a")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))], ["lang"]):
        scored = scored.withColumn("place", F.rank().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("place") <= most)
    scored = stored(scored, "best-phrases")
    places = scored.select("phrase", F.posexplode("phrase").alias("at", "key"))
    spelled = _spelled(texts, places.select("key").distinct())
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = scored.join(places.join(spelled, "key").groupBy("phrase").agg(text.alias("text")), "phrase")
    best = Window.partitionBy("lang").orderBy(*order, "text")
    return named.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"
    )
