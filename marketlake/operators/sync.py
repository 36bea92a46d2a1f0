"""Bring a stored table up to date from full extracts that carry no update times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.tables import publish, readable_path


def compare_snapshots(stored: DataFrame, extract: DataFrame, key: str) -> DataFrame:
    """One row per key whose rows differ: the key, change and changed_columns.

    Both frames have the same columns and each key once. Values are compared exactly, NULL
    equal to NULL alone. change is `inserted`, `deleted` or `changed`; changed_columns lists
    the differing columns in their order, and is empty for inserted and deleted rows.
    """
    others = [c for c in extract.columns if c != key]
    pack = lambda df, name: df.select(key, F.struct(*others).alias(name))
    both = pack(stored, "old").join(pack(extract, "new"), key, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in others]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(F.size(differing) > 0, "changed")
    return both.select(
        key, change.alias("change"), F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    ).where(F.col("change").isNotNull())


def sync_from_extract(spark: SparkSession, target: str, extract: DataFrame, key: str) -> DataFrame:
    """Make the table at `target` equal the extract, all or nothing, and return what changed.

    The changes are stored beside the table, as `<target>_changes`, before it is replaced: a
    stop in between leaves the old table, and the next run finds the same changes. An
    extract that equals the table replaces nothing.
    """
    stored = spark.read.schema(extract.schema).parquet(readable_path(spark, target))
    changes = f"{target.rstrip('/')}_changes"
    if publish(compare_snapshots(stored, extract, key), changes).rows:
        publish(extract, target)
    return spark.read.parquet(changes)
