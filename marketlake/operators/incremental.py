"""Incremental maintenance: merge changed items by key, refresh affected fact orders.

Current items are kept as batches of versions: a merge only adds its batch's files, and
reading picks the newest version of each key. `compact` now and then replaces the batches
by one without the versions that lost. The order fact is partitioned by purchase month
(late changes touch few months); a refresh reads and replaces only those months. Both are
idempotent (newest version wins; an order's fact rows are recomputed whole), so a rerun
after a stop completes the work without loss or doubling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import month_text
from ..schemas import ITEM_KEY
from ..sinks.tables import (
    WriteResult,
    add_batch,
    batches,
    finish_partition_swaps,
    publish,
    publish_partitions,
    put_batches_aside,
    read_batches,
    readable_path,
    stored_batch,
    table_exists,
)
from . import gold
from .current import latest_per_key

WATERMARK_SCHEMA = T.StructType([T.StructField("high_water_mark", T.TimestampNTZType())])
FACT_PARTITION = "purchase_month"


def _touched(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in a batch (bounded by the partitioning)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def merge_latest_into(changed: DataFrame, folder: str, key=ITEM_KEY, order_col: str = "updated_at") -> WriteResult:
    """Merge `changed` into the table of versions at `folder`, newest version per key winning.

    Only new files are written, so the cost follows the batch. An older version never
    replaces a newer one and a batch merged again changes nothing that `read_latest` returns.
    """
    return add_batch(latest_per_key(changed, key, order_col), folder)


def read_latest(spark: SparkSession, folder: str, key=ITEM_KEY, order_col: str = "updated_at") -> DataFrame:
    """The newest version of every key merged so far."""
    return latest_per_key(read_batches(spark, folder), key, order_col)


def compact(spark: SparkSession, folder: str, key=ITEM_KEY, order_col: str = "updated_at") -> None:
    """Replace all batches of a table of versions by one that holds the newest versions.

    The new batch arrives before the old ones go, and versions held twice read as one, so
    a stop at any point leaves the same rows.
    """
    old = batches(spark, folder)
    if len(old) > 1:
        add_batch(read_latest(spark, folder, key, order_col), folder)
        put_batches_aside(spark, folder, old)


def merge_items(spark: SparkSession, target: str, changed: DataFrame) -> None:
    """Merge changed item rows into the current-items table at `target`.

    Versions live in `<target>/rows`; the high-water mark (greatest
    updated_at merged so far) in `<target>/high_water_mark`, published after the rows,
    so it never runs ahead of them: after a stop it can only lag, and re-merging rows
    from before it changes nothing.
    """
    rows_path, mark_path = f"{target}/rows", f"{target}/high_water_mark"
    previous = (spark.read.parquet(readable_path(spark, mark_path)) if table_exists(spark, mark_path)
                else spark.createDataFrame([], WATERMARK_SCHEMA))
    with stored_batch(changed, rows_path) as batch:
        merge_latest_into(batch, rows_path)
        mark = previous.unionByName(batch.agg(F.max("updated_at").alias("high_water_mark"))).agg(
            F.max("high_water_mark").alias("high_water_mark")
        )
        publish(mark, mark_path)


def read_current_items(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, f"{target}/rows")


def read_high_water_mark(spark: SparkSession, target: str):
    row = spark.read.parquet(f"{target}/high_water_mark").first()
    return None if row is None else row[0]


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """Rows grouped by the partition column before a partitioned write.

    The `rebalance` hint shuffles by `column` and lets adaptive execution split an
    oversized partition (a busy month or bucket) across several tasks and merge small
    ones, so each write task covers few partition values and files stay few and of a
    sensible size instead of one per task and value.
    """
    return df.hint("rebalance", column)


def _by_month(fact: DataFrame) -> DataFrame:
    return rebalanced(fact.withColumn(FACT_PARTITION, month_text("order_purchase_timestamp")), FACT_PARTITION)


def store_fact(fact: DataFrame, folder: str) -> WriteResult:
    """Store the order fact partitioned by purchase month ('YYYY-MM'), so month queries
    prune and a refresh rewrites only the months it touches."""
    return publish(_by_month(fact), folder, partition_by=[FACT_PARTITION])


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop(FACT_PARTITION)


def refresh_fact_orders(
    spark: SparkSession,
    folder: str,
    arriving_items: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> list:
    """Recompute every fact row of each order that has an arriving item.

    `orders`, `items`, `payments` and `reviews` are the full silver inputs after the
    arrival. Only the purchase months of affected orders are read and rewritten;
    other orders' rows in those months are kept as they are. Returns the months.
    """
    finish_partition_swaps(spark, folder)
    affected = arriving_items.select("order_id").distinct()
    affected_orders = orders.join(affected, "order_id", "left_semi")
    months = [m for m in _touched(affected_orders.select(month_text("order_purchase_timestamp").alias("m")), "m")
              if m is not None]
    if not months:
        return []
    stored = spark.read.schema(_fact_schema(spark, folder)).parquet(folder)
    kept = stored.where(F.col(FACT_PARTITION).isin(months)).join(affected, "order_id", "left_anti")
    recomputed = gold.fact_orders(
        affected_orders,
        items.join(affected, "order_id", "left_semi"),
        payments.join(affected, "order_id", "left_semi"),
        reviews.join(affected, "order_id", "left_semi"),
    ).withColumn(FACT_PARTITION, month_text("order_purchase_timestamp"))
    merged = rebalanced(kept.unionByName(recomputed), FACT_PARTITION)
    publish_partitions(merged, folder, FACT_PARTITION, months)
    return months


def _fact_schema(spark: SparkSession, folder: str) -> T.StructType:
    """Stored fact schema with the month partition read as text."""
    stored = spark.read.parquet(folder).schema
    fields = [f for f in stored.fields if f.name != FACT_PARTITION]
    return T.StructType(fields + [T.StructField(FACT_PARTITION, T.StringType())])
