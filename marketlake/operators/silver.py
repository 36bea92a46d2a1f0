"""Silver models: typed and cleaned copies of the bronze tables, one row per input row.

None of them filters or deduplicates; each is a single projection, so Spark runs it as
one whole-stage-generated scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clean_upper, default_zip, parse_time, to_cents
from ..schemas import ORDER_TIME_COLUMNS


def silver_customers(bronze: DataFrame) -> DataFrame:
    """Default missing zip prefixes to '00000'; strip and upper-case city and state."""
    return bronze.select(
        "customer_id",
        "customer_unique_id",
        default_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        clean_upper("customer_city").alias("customer_city"),
        clean_upper("customer_state").alias("customer_state"),
    )


def silver_sellers(bronze: DataFrame) -> DataFrame:
    """The buyer cleaning rules applied to sellers."""
    return bronze.select(
        "seller_id",
        default_zip("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        clean_upper("seller_city").alias("seller_city"),
        clean_upper("seller_state").alias("seller_state"),
    )


PRODUCT_MEASURES = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)


def silver_products(bronze: DataFrame) -> DataFrame:
    """Zero for missing measures, corrected column names, category untouched."""
    return bronze.select(
        "product_id",
        "product_category_name",
        *[F.coalesce(F.col(src), F.lit(0).cast("bigint")).alias(dst) for src, dst in PRODUCT_MEASURES],
    )


def silver_categories(bronze: DataFrame) -> DataFrame:
    """Portuguese and English category names, unchanged."""
    return bronze.select("product_category_name", "product_category_name_english")


def silver_orders(bronze: DataFrame) -> DataFrame:
    """Parse the five milestone times; '' or NULL means not reached, bad text fails."""
    return bronze.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_time(c, f"orders.{c}", empty_is_null=True).alias(c) for c in ORDER_TIME_COLUMNS],
    )


def silver_order_items(bronze: DataFrame) -> DataFrame:
    """Parse the shipping limit, round money to exact cents, drop the audit columns."""
    return bronze.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        parse_time("shipping_limit_date", "order_items.shipping_limit_date").alias("shipping_limit_date"),
        to_cents("price", "order_items.price").alias("price"),
        to_cents("freight_value", "order_items.freight_value").alias("freight_value"),
    )


def silver_order_payments(bronze: DataFrame) -> DataFrame:
    """Round payment values to exact cents."""
    return bronze.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        to_cents("payment_value", "order_payments.payment_value").alias("payment_value"),
    )


def silver_order_reviews(bronze: DataFrame) -> DataFrame:
    """Parse creation and answer times; scores and comments pass through."""
    return bronze.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        parse_time("review_creation_date", "order_reviews.review_creation_date").alias("review_creation_date"),
        parse_time("review_answer_timestamp", "order_reviews.review_answer_timestamp").alias(
            "review_answer_timestamp"
        ),
    )


SILVER_MODELS = {
    "customers": silver_customers,
    "sellers": silver_sellers,
    "products": silver_products,
    "categories": silver_categories,
    "orders": silver_orders,
    "order_items": silver_order_items,
    "order_payments": silver_order_payments,
    "order_reviews": silver_order_reviews,
}
