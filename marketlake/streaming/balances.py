"""Keep what each order still owes, from the item and payment streams together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.current import latest_item_versions, latest_per_key
from ..operators.silver import silver_order_items, silver_order_payments
from ..schemas import ORDER_ITEMS, ORDER_PAYMENTS
from ..sources.files import read_table_or_empty
from .jobs import start_stream, stream_source

#: Folders that the rows of all orders are dealt to; a micro-batch reads those of its orders.
BUCKETS = 64


def order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order found in either frame, the totals of its current items and its payments, and
    payments minus items.

    items: raw item versions; payments: raw payments, exact repeats counted once. Missing
    amounts add nothing, and a side without rows counts 0.00.
    """
    money = lambda c, digits: F.coalesce(F.sum(c), F.lit(0)).cast(f"decimal({digits},2)")
    item = silver_order_items(latest_item_versions(items)).select("order_id", (F.col("price") + F.col("freight_value")).alias("item"))
    paid = silver_order_payments(payments.distinct()).select("order_id", F.col("payment_value").alias("paid"))
    totals = item.unionByName(paid, allowMissingColumns=True).groupBy("order_id").agg(money("item", 21).alias("items_total"), money("paid", 20).alias("paid_total"))
    return totals.withColumn("balance", (F.col("paid_total") - F.col("items_total")).cast("decimal(22,2)"))


def keep_order_balances(
    spark: SparkSession,
    items_dir: str,
    payments_dir: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the balances under `target` up to date from arriving item and payment files.

    One query reads both streams. Each micro-batch appends its rows to `<target>/items` and
    `<target>/payments`, works out the balances of its orders from all their rows so far
    and appends those to `<target>/balances` with the batch's number. Corrections and late
    rows of either side thus count whenever they arrive. A batch that runs again after a
    stop appends the same rows, which count once. Read the result with `read_order_balances`.
    """
    sides = {"items": ORDER_ITEMS, "payments": ORDER_PAYMENTS}
    streams = [
        stream_source(spark, folder, schema, files_per_batch).select("order_id", F.struct(*schema.names).alias(side))
        for folder, (side, schema) in zip((items_dir, payments_dir), sides.items(), strict=True)
    ]
    bucket = F.pmod(F.hash("order_id"), F.lit(BUCKETS)).alias("bucket")

    def merge_batch(batch: DataFrame, number: int) -> None:
        orders = batch.select("order_id", bucket).distinct()
        touched = [r.bucket for r in orders.select("bucket").distinct().collect()]
        rows = {}
        for side, schema in sides.items():
            path = f"{target}/{side}"
            new = batch.where(F.col(side).isNotNull()).select(f"{side}.*", bucket)
            new.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)
            stored = read_table_or_empty(spark, path, new.schema).where(F.col("bucket").isin(touched))
            rows[side] = stored.join(orders, ["bucket", "order_id"], "left_semi").select(*schema.names)
        balances = order_balances(rows["items"], rows["payments"]).withColumn("batch", F.lit(number))
        balances.write.mode("append").parquet(f"{target}/balances")

    both = streams[0].unionByName(streams[1], allowMissingColumns=True)
    return start_stream(both.writeStream.foreachBatch(merge_batch), checkpoint, available_now)


def read_order_balances(spark: SparkSession, target: str) -> DataFrame:
    """The newest balance of every order."""
    return latest_per_key(spark.read.parquet(f"{target}/balances"), ["order_id"], "batch").drop("batch")
