"""Buyers over time: the addresses they bought from, and scores for campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reports import buyer_value, orders_by_person

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def buyer_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person and run of consecutive orders from one address.

    customers and orders are silver tables; orders without a purchase time and buyers without
    a person id are left out. A return to an earlier address starts a new version; valid_to
    is when the next one begins, NULL for the current address.
    """
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
    placed = bought.join(customers.where(F.col("customer_unique_id").isNotNull()), "customer_id")
    own = Window.partitionBy("customer_unique_id")
    address = F.struct(*ADDRESS)
    moved = ~address.eqNullSafe(F.lag(address).over(own.orderBy("at", "order_id")))
    runs = placed.withColumn("moved", moved.cast("int")).withColumn("version", F.sum("moved").over(own.orderBy("at", "order_id")).cast("int"))
    versions = runs.groupBy("customer_unique_id", "version").agg(
        *[F.any_value(c).alias(c) for c in ADDRESS], F.min("at").alias("valid_from"), F.count("*").alias("orders")
    )
    return versions.select(
        "customer_unique_id", "version", *ADDRESS, "valid_from", F.lead("valid_from").over(own.orderBy("version")).alias("valid_to"), "orders"
    )


def counts_below(values: DataFrame, column: str, part: F.Column) -> DataFrame:
    """Every distinct value of a column with `below`, the number of rows with a smaller one.

    Values are counted first, then added up within parts of the value range and over the
    parts' totals, so no task sees more than one part's distinct values. `part` must not
    decrease as the value grows.
    """
    counts = values.groupBy(column).agg(F.count("*").alias("n")).withColumn("part", part)
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before(Window.orderBy("part"))), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("n").over(before(Window.partitionBy("part").orderBy(column))), F.lit(0))
    return counts.withColumn("within", within).join(parts, "part").select(column, (F.col("before") + F.col("within")).alias("below"))


def buyer_rfm_scores(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Scores from 1 to 5 of every person for how recently, how often and for how much they
    bought, each by the share of persons with a smaller value. Equal values score the same.

    orders, customers: silver tables; items: current items. Persons without a purchase time
    are left out.
    """
    last = orders_by_person(orders, customers).groupBy("customer_unique_id").agg(F.max("order_purchase_timestamp").alias("last_purchase"))
    persons = buyer_value(orders, customers, items).join(last.where(F.col("last_purchase").isNotNull()), "customer_unique_id")
    persons = persons.select("customer_unique_id", "last_purchase", "orders", "spend")
    everyone = persons.agg(F.count("*")).scalar()
    measures = {
        "recency_score": ("last_purchase", F.unix_date(F.to_date("last_purchase"))),
        "frequency_score": ("orders", F.floor(F.col("orders") / 1000)),
        "monetary_score": ("spend", F.floor(F.col("spend") / 100)),
    }
    scored = persons
    for score, (column, part) in measures.items():
        below = counts_below(persons, column, part).select(column, (1 + F.floor(F.col("below") * 5 / everyone)).cast("int").alias(score))
        scored = scored.join(below, column)
    return scored.select("customer_unique_id", "last_purchase", "orders", "spend", *measures)
