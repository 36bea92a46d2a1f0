"""Lazy access to the raw extracts and their silver and gold forms for one source folder.

Each property builds a DataFrame plan only; nothing runs until an action, and every
plan reads the Parquet extracts with the declared schema so Catalyst can prune
columns and push filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import current, gold, silver
from ..sources.files import read_source


class Inputs:
    """Raw, silver and gold DataFrames over the extracts in `source_dir`."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def silver(self, name: str) -> DataFrame:
        return silver.SILVER_MODELS[name](self.raw(name))

    @cached_property
    def customers(self) -> DataFrame:
        return self.silver("customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.silver("sellers")

    @cached_property
    def products(self) -> DataFrame:
        return self.silver("products")

    @cached_property
    def categories(self) -> DataFrame:
        return self.silver("categories")

    @cached_property
    def orders(self) -> DataFrame:
        return self.silver("orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.silver("order_items")

    @cached_property
    def order_payments(self) -> DataFrame:
        return self.silver("order_payments")

    @cached_property
    def order_reviews(self) -> DataFrame:
        return self.silver("order_reviews")

    @cached_property
    def current_items_raw(self) -> DataFrame:
        """Latest version of every item key, raw columns."""
        return current.latest_item_versions(self.raw("order_items"))

    @cached_property
    def current_items(self) -> DataFrame:
        """Latest version of every item key, with silver typing (cents, parsed time)."""
        return silver.silver_order_items(self.current_items_raw)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.products, self.categories)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in silver.SILVER_MODELS}
