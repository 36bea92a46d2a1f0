"""What orders hold together: payments spread over their items, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import strip_spaces

#: Products of one order that a task pairs with each other; a larger order is cut into blocks.
BASKET_BLOCK = 200


def _cents(c: str | F.Column) -> F.Column:
    return (c * 100).cast("decimal(20,0)")


def split_payments_over_items(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each item was paid with: one row per item and payment type of its order.

    items: current items; payments: silver payments, exact repeats counted once. A type's
    total is spread in proportion to price + freight_value; a NULL or negative sum weighs 0,
    and where all weigh 0 they weigh the same. Shares are rounded down to a cent, and the
    cents left over go to the largest cut-off fractions, ties by item number, product and
    seller. A negative total is spread like its absolute value. Amounts therefore add up
    to the total of each order and payment type exactly.
    """
    own = Window.partitionBy("order_id")
    weight = F.greatest(F.coalesce(_cents(F.col("price") + F.col("freight_value")), F.lit(0)), F.lit(0)).cast("decimal(12,0)")
    weighed = items.select("order_id", "order_item_id", "product_id", "seller_id", weight.alias("given")).withColumn(
        "weight", F.when(F.max("given").over(own) > 0, F.col("given")).otherwise(F.lit(1)).cast("decimal(12,0)")
    ).withColumn("weights", F.sum("weight").over(own).cast("decimal(18,0)"))
    totals = payments.distinct().groupBy("order_id", "payment_type").agg(F.coalesce(F.sum("payment_value"), F.lit(0)).alias("total"))
    totals = totals.select("order_id", "payment_type", F.signum("total").cast("int").alias("sign"), F.abs(_cents(F.col("total"))).alias("cents"))
    # Whole division keeps every cent; the remainder orders the cut-off fractions.
    shares = weighed.join(totals, "order_id").withColumn("part", (F.col("cents") * F.col("weight")).cast("decimal(38,0)")).select(
        "*", F.expr("part div weights").alias("share"), F.expr("part % weights").alias("cut_off")
    )
    group = Window.partitionBy("order_id", "payment_type")
    left_over = F.col("cents") - F.sum("share").over(group)
    place = F.row_number().over(group.orderBy(F.desc("cut_off"), "order_item_id", "product_id", "seller_id"))
    cents = F.col("share") + F.when(place <= left_over, 1).otherwise(0)
    return shares.select(
        "order_id", "order_item_id", "product_id", "seller_id", "payment_type",
        (F.col("sign") * cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("amount"),
    )


def products_bought_together(items: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every pair of products that share an order, with counts of orders and the lift.

    items: current items; blank product ids are left out. Each product of an order is in one
    of its blocks, and blocks are paired with each other, so the pairs of one huge order are
    made by many tasks. lift is orders_together * orders / (orders_a * orders_b).
    """
    product = strip_spaces("product_id")
    held = items.select("order_id", product.alias("product")).where(F.col("product") != "").distinct()
    per_product = held.groupBy("product").agg(F.count("*").alias("orders"))
    sizes = held.groupBy("order_id").agg(F.count("*").alias("products")).where(F.col("products") > 1)
    blocks = F.ceil(F.col("products") / block).cast("int")
    placed = held.join(sizes, "order_id").select(
        "order_id", "product", F.pmod(F.hash("product"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    a = placed.select("order_id", F.col("product").alias("product_a"), F.col("own").alias("block_a"), F.col("other").alias("block_b"))
    b = placed.select("order_id", F.col("product").alias("product_b"), F.col("other").alias("block_a"), F.col("own").alias("block_b"))
    pairs = a.join(b, ["order_id", "block_a", "block_b"]).where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in "ab":
        counted = counted.join(per_product.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    orders = held.agg(F.count_distinct("order_id").cast("double")).scalar()
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
