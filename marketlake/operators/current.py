"""Current item versions: the newest row per source item key.

The extract carries corrections (a later `updated_at` with a changed amount) and exact
repeats from restarted extracts. Reports and the streaming and incremental jobs all
agree on one rule: per key, the row with the greatest `updated_at` wins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ITEM_KEY


def _any_null(cols) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def latest_per_key(df: DataFrame, key=ITEM_KEY, order_col: str = "updated_at") -> DataFrame:
    """Keep, per key, the row with the greatest `order_col`.

    Rows with a NULL key part never match a key; they are kept once per distinct row.
    `row_number() == 1` lets Spark insert a partial per-key limit before the shuffle, so
    a key repeated across many rows sends one row per map task, not all of them.
    """
    columns = df.columns
    others = [c for c in columns if c not in key]
    # For NULL keys the partition also holds the whole row, so only identical rows meet.
    null_group = F.when(_any_null(key), F.struct(*[F.col(c) for c in others]))
    w = Window.partitionBy(*[F.col(c) for c in key], null_group).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*columns)


def latest_item_versions(items: DataFrame) -> DataFrame:
    """One row per item key (order, item number, product, seller): the newest version."""
    return latest_per_key(items, ITEM_KEY, "updated_at")
