"""Gold models: five dimensions and the order fact, built from silver DataFrames.

Joins are declared without hints. Catalyst broadcasts a side only when its measured
size is under `spark.sql.autoBroadcastJoinThreshold` and adaptive execution re-plans
from real shuffle sizes, so a lookup that stays small is broadcast and one that grows
falls back to a shuffle join instead of exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    padded_month,
    padded_weekday,
    seconds_with_fraction,
    strip_spaces,
)
from ..schemas import ORDER_TIME_COLUMNS


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per buyer record; records of the same person are not merged."""
    return customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    """One row per cleaned seller."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with the English category name as third column; untranslated gives NULL."""
    english = categories.select(
        F.col("product_category_name").alias("_category"),
        "product_category_name_english",
    )
    joined = products.join(english, products["product_category_name"] == english["_category"], "left")
    return joined.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_payment(payments: DataFrame) -> DataFrame:
    """Distinct payment types, compared exactly; NULL is one of them."""
    return payments.select("payment_type").distinct()


def order_instants(orders: DataFrame) -> DataFrame:
    """Distinct non-NULL instants among the five milestone columns, in one scan."""
    stacked = orders.select(
        F.explode(F.array(*[F.col(c) for c in ORDER_TIME_COLUMNS])).alias("timestamp")
    )
    return stacked.where(F.col("timestamp").isNotNull()).distinct()


def dim_time(orders: DataFrame) -> DataFrame:
    """Every distinct milestone instant with calendar parts and padded English names."""
    ts = F.col("timestamp")
    return order_instants(orders).select(
        ts,
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        seconds_with_fraction(ts).alias("second"),
        padded_weekday(ts).alias("day_of_week"),
        padded_month(ts).alias("month_name"),
    )


FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "seller_id",
    "product_id",
    "order_status",
    *ORDER_TIME_COLUMNS,
    "price",
    "freight_value",
    "payment_type",
    "payment_value",
    "review_score",
    "review_comment_title",
    "review_comment_message",
)


def qualifying_orders(orders: DataFrame) -> DataFrame:
    """Orders with purchase, approval and estimated-delivery times; status not filtered."""
    return orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_approved_at").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )


def qualifying_items(items: DataFrame) -> DataFrame:
    """Items whose product and seller ids are non-blank, with the ids stripped.

    Zero freight becomes NULL after the rounding to cents, so 0.004 does too.
    """
    product = strip_spaces("product_id")
    seller = strip_spaces("seller_id")
    return items.select(
        "order_id",
        seller.alias("seller_id"),
        product.alias("product_id"),
        "price",
        F.nullif(F.col("freight_value"), F.lit(0).cast("decimal(10,2)")).alias("freight_value"),
    ).where((F.col("product_id") != "") & (F.col("seller_id") != ""))


def fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Approved orders x items x max(1, payments) x max(1, reviews), no deduplication.

    All four inputs are partitioned once on order_id; the three joins share that
    partitioning, so each input is exchanged exactly once.
    """
    o = qualifying_orders(orders).select("order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS)
    i = qualifying_items(items)
    p = payments.select("order_id", "payment_type", "payment_value")
    r = reviews.select("order_id", "review_score", "review_comment_title", "review_comment_message")
    return (
        o.join(i, "order_id", "inner")
        .join(p, "order_id", "left")
        .join(r, "order_id", "left")
        .select(*FACT_COLUMNS)
    )
