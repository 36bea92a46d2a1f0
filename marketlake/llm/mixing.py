"""Mix sources to target weights over output shards, with DataFrame functions only.

Each source's documents fall into a fixed number of blocks. A source draws whole blocks
in permuted order, as many passes as its target asks for, so draws are disjoint within a
pass. The draws of all sources are then split recursively in equal halves among output
shards: at each node of that tree a random half of the draws goes left, so the share of
each source follows a multivariate hypergeometric law and every quota stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import free_names, stored

BLOCKS = 256
CLOSING_ROUNDS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """source, source_size, target, passes, rest.

    Sources take `weights` in turn by code point, null last. Together they get `share` of
    all words; what a target would have beyond `most` times its source goes to the others
    by weight. With sources ordered by the level at which they are full, that common
    level is the highest one any prefix of full sources leaves for the rest.
    """
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") % len(weights) + 1).cast("int"))
    every = Window.partitionBy(F.lit(0))
    filled = every.orderBy(F.col("most") / F.col("weight"), "nth")
    up_to = filled.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = ranked.withColumns({"weight": weight, "most": F.col("source_size") * F.lit(float(most))}).withColumn(
        "level",
        (F.sum("source_size").over(every) * share - F.sum("most").over(up_to) + F.col("most"))
        / (F.sum("weight").over(every) - F.sum("weight").over(up_to) + F.col("weight")),
    )
    target = F.least("most", F.max("level").over(every) * F.col("weight"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return levels.select("source", "source_size", target.alias("target")).withColumn("passes", passes.cast("int")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")
    )


def _random(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def deal_draws(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Add `shard`: the leaf of a splitting tree with 2 ** levels leaves that a draw reaches."""
    dealt = draws.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        nth = F.row_number().over(node.orderBy(_random(seed + level, "source", "block", "draw"), "source", "block", "draw"))
        dealt = dealt.withColumn("shard", F.col("shard") * 2 + (2 * nth > F.count("*").over(node)).cast("int"))
    return dealt


def plan_mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    shard_levels: int = 6,
    seed: int = 0,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken, shards.

    documents: doc_id, text, source; other columns are ignored. size counts words (runs
    of bytes other than space and U+0009 to U+000D), 0 for a null text. `shards` names
    the output shard of every copy that the mix takes, and taken = size * copies, at most
    `most` times the size rounded up. A source's last block is taken in part, and the
    documents that then come nearest to the target close the gap. Equal input gives an
    equal mix; repeated rows are documents of their own with equal decisions; an empty
    table gives no rows.
    """
    sizes = stored(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("block", F.pmod(_random(seed, "doc_id"), F.lit(BLOCKS)).cast("int")),
        "sizes",
    )
    # Small tables of known size: Spark broadcasts them below its threshold only.
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    same_source = lambda other: sizes["source"].eqNullSafe(other["source"])

    own = Window.partitionBy("source").orderBy(_random(seed + 1, "source", "block"), "block")
    words = sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
    words = words.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    words = words.withColumn("room", F.col("rest") - F.sum("words").over(own) + F.col("words"))
    draws = F.col("passes") + (F.col("room") > 0).cast("int")
    blocks = words.select(
        "source", "block", "source_size", "target", "rest", "passes", draws.alias("draws"),
        F.when((F.col("room") > 0) & (F.col("room") < F.col("words")), F.col("room")).alias("part"),
    )
    dealt = deal_draws(
        blocks.where("draws > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "draws")).alias("draw")),
        shard_levels, seed,
    ).groupBy(F.col("source").alias("of"), F.col("block").alias("of_block")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("draw", "shard"))), lambda d: d.shard).alias("shards")
    )
    blocks = stored(
        blocks.join(dealt, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")), "left")
        .drop("of", "of_block"), "blocks",
    )
    rows = sizes.join(blocks, same_source(blocks) & (sizes["block"] == blocks["block"])).drop(blocks["source"], blocks["block"])

    in_part = Window.partitionBy("source").orderBy(_random(seed + 2, "doc_id"), "doc_id")
    part = rows.where("part is not null").withColumn("fits", F.sum("size").over(in_part) <= F.col("part"))
    drawn = rows.where("part is null").withColumn("copies", F.coalesce("draws", F.lit(0))).unionByName(
        part.withColumn("copies", F.col("draws") - 1 + F.col("fits").cast("int")).drop("fits")
    )
    last_shard = blocks.where("part is not null").select(
        F.col("source").alias("part_of"), F.element_at("shards", -1).alias("last_shard")
    )
    drawn = drawn.withColumn("closes", F.lit(False))
    for _ in range(CLOSING_ROUNDS):
        drawn = stored(_close_gaps(drawn), "drawn")
    base = F.when(F.col("copies") > 0, F.slice("shards", 1, F.col("copies") - F.col("closes").cast("int")))
    base = F.coalesce(base, F.array().cast("array<int>"))
    shards = F.when(F.col("closes"), F.concat(base, F.array(F.coalesce("last_shard", F.lit(0))))).otherwise(base)
    return drawn.join(stored(last_shard, "last-shards"), F.col("source").eqNullSafe(F.col("part_of")), "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), shards.alias("shards")
    )


def _close_gaps(drawn: DataFrame) -> DataFrame:
    """Take one more document of each source if that brings it nearer to its target."""
    extra = F.col("copies") - F.col("passes")
    gaps = drawn.groupBy("source").agg((F.max("rest") - F.sum(extra * F.col("size"))).alias("gap"))
    gaps = stored(gaps.where("gap > 0").withColumnRenamed("source", "of"), "gaps")
    off = F.abs(F.col("gap") - F.col("size"))
    last = drawn.where(extra == 0).join(gaps, F.col("source").eqNullSafe(F.col("of"))).where(off < F.col("gap"))
    last = stored(last.groupBy("of").agg(F.min_by("doc_id", F.struct(off, "doc_id")).alias("last_id")), "closing")
    closes = F.coalesce((F.col("doc_id") == F.col("last_id")) & (extra == 0), F.lit(False))
    return drawn.join(last, F.col("source").eqNullSafe(F.col("of")), "left").withColumns(
        {"copies": F.col("copies") + closes.cast("int"), "closes": F.col("closes") | closes}
    ).drop("of", "last_id")


def mix_documents(documents: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it was drawn, by
    output shard and in random order within it."""
    own_id, shards, draw = free_names(documents, "_id", "_shards", "_draw")
    plan = plan_mix(documents, **settings).select(F.col("doc_id").alias(own_id), F.col("shards").alias(shards)).dropDuplicates([own_id])
    drawn = documents.join(plan, F.col("doc_id").cast("long").eqNullSafe(F.col(own_id))).drop(own_id)
    drawn = drawn.withColumn(draw, F.explode(shards)).drop(shards)
    return drawn.repartition(draw, F.pmod(F.xxhash64("doc_id"), F.lit(16))).sortWithinPartitions(draw, F.xxhash64("doc_id", draw)).drop(draw)
