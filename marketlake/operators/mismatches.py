"""Why an order's payments and items do not add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import to_cents
from ..schemas import ITEM_KEY


def explain_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order that the payment reconciliation reports, with the likely cause and what
    was paid beyond its current items.

    items, payments: raw tables. The first cause that applies counts: 'copies' if the totals
    agree to the cent once exact copies of rows count once, 'corrections' if they then agree
    with only the newest or only the oldest version of every item, 'interest' if more was paid
    than the current items cost and a payment had several instalments, else 'unexplained'.
    Both tables are dealt by order once; copies, versions and totals all use that partitioning.
    """
    version = Window.partitionBy(*ITEM_KEY)
    amount = to_cents("price", "order_items.price") + to_cents("freight_value", "order_items.freight_value")
    rows = items.repartition("order_id").groupBy(*items.columns).agg(F.count("*").alias("copies"))
    rows = rows.select(
        "order_id", "copies", amount.alias("amount"),
        (F.row_number().over(version.orderBy(F.col("updated_at").desc_nulls_last())) == 1).alias("newest"),
        (F.row_number().over(version.orderBy(F.col("updated_at").asc_nulls_first())) == 1).alias("oldest"),
    )
    costs = rows.groupBy("order_id").agg(
        F.sum(F.col("amount") * F.col("copies")).alias("all_items"),
        F.sum("amount").alias("items_once"),
        F.sum(F.when(F.col("newest"), F.col("amount"))).alias("newest_items"),
        F.sum(F.when(F.col("oldest"), F.col("amount"))).alias("oldest_items"),
    )
    paid = payments.repartition("order_id").groupBy(*payments.columns).agg(F.count("*").alias("copies"))
    paid = paid.withColumn("amount", to_cents("payment_value", "order_payments.payment_value")).groupBy("order_id").agg(
        F.sum(F.col("amount") * F.col("copies")).alias("all_paid"),
        F.sum("amount").alias("paid"),
        F.max("payment_installments").alias("installments"),
    )
    agree = lambda total, sum_paid="paid": F.coalesce(F.abs(F.col(total) - F.col(sum_paid)) <= F.expr("0.01"), F.lit(False))
    off = F.abs(F.col("all_items") - F.col("all_paid")) > F.expr("0.01")
    cause = (
        F.when(agree("items_once"), "copies")
        .when(agree("newest_items") | agree("oldest_items"), "corrections")
        .when((F.col("paid") > F.col("newest_items")) & (F.col("installments") > 1), "interest")
        .otherwise("unexplained")
    )
    return costs.join(paid, "order_id").where(off).select(
        "order_id", cause.alias("cause"), (F.col("paid") - F.col("newest_items")).cast("decimal(22,2)").alias("difference")
    )
