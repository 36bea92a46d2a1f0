"""Silver and gold models and current items as plans over a source folder.

Each function takes a session and the folder of raw extracts and returns the model's
DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import gold
from .inputs import Inputs


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default missing zip prefixes to '00000'; strip and upper-case city and state."""
    return Inputs(spark, source_dir).customers


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The buyer cleaning rules applied to sellers."""
    return Inputs(spark, source_dir).sellers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero for missing measures, corrected column names, category untouched."""
    return Inputs(spark, source_dir).products


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portuguese and English category names, unchanged."""
    return Inputs(spark, source_dir).categories


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the five milestone times; '' or NULL means not reached, bad text fails."""
    return Inputs(spark, source_dir).orders


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the shipping limit, round money to exact cents, drop the audit columns."""
    return Inputs(spark, source_dir).order_items


def silver_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round payment values to exact cents."""
    return Inputs(spark, source_dir).order_payments


def silver_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse creation and answer times; scores and comments pass through."""
    return Inputs(spark, source_dir).order_reviews


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per buyer record; records of the same person are not merged."""
    return gold.dim_customer(Inputs(spark, source_dir).customers)


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per cleaned seller."""
    return gold.dim_seller(Inputs(spark, source_dir).sellers)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with the English category name as third column; untranslated gives NULL."""
    return Inputs(spark, source_dir).dim_product


def dim_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct payment types, compared exactly; NULL is one of them."""
    return gold.dim_payment(Inputs(spark, source_dir).order_payments)


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct milestone instant with calendar parts and padded English names."""
    return gold.dim_time(Inputs(spark, source_dir).orders)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approved orders x items x max(1, payments) x max(1, reviews), no deduplication."""
    i = Inputs(spark, source_dir)
    return gold.fact_orders(i.orders, i.order_items, i.order_payments, i.order_reviews)


def latest_item_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item key (order, item number, product, seller): the newest version."""
    return Inputs(spark, source_dir).current_items_raw
