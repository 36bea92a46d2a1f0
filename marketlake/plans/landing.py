"""Landing, warehouse build, full refresh and load metrics as plans over a source folder.

Each call writes into a fresh folder under the session's warehouse directory and
returns what was written, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import SOURCES
from ..session import new_run_root
from ..sources.files import read_source
from . import jobs


def _land(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    root = new_run_root(spark, f"land-{name}")
    jobs.land_source(spark, source_dir, name, root)
    return jobs.read_bronze(spark, root, name)


def land_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer extract copied unchanged into bronze_customers; returns the stored table."""
    return _land(spark, source_dir, "customers")


def land_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller extract copied unchanged into bronze_sellers; returns the stored table."""
    return _land(spark, source_dir, "sellers")


def land_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product extract, misspelt column names kept, copied into bronze_products."""
    return _land(spark, source_dir, "products")


def land_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category translation list copied unchanged into bronze_categories."""
    return _land(spark, source_dir, "categories")


def land_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order extract, milestone times still text, copied into bronze_orders."""
    return _land(spark, source_dir, "orders")


def land_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item extract with its audit times, every version and repeat, copied into bronze_order_items."""
    return _land(spark, source_dir, "order_items")


def land_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment extract, repeats kept, copied into bronze_order_payments."""
    return _land(spark, source_dir, "order_payments")


def land_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review extract, texts and times unchanged, copied into bronze_order_reviews."""
    return _land(spark, source_dir, "order_reviews")


def land_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the default station and window from the stored feed extract."""
    root = new_run_root(spark, "land-weather")
    jobs.land_weather(spark, read_source(spark, source_dir, "weather"), root, cap=jobs.WEATHER_CAP)
    return jobs.read_bronze(spark, root, "weather")


def sink_load_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written by each of the eight commerce landings."""
    root = new_run_root(spark, "land-all")
    report = jobs.Report()
    for name, source in SOURCES.items():
        report.add("bronze", source.bronze, jobs.land_source(spark, source_dir, name, root))
    return report.to_frame(spark).select("table_name", "rows")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver and gold with the raw extracts standing as bronze."""
    root = new_run_root(spark, "warehouse")
    bronze = {name: read_source(spark, source_dir, name) for name in SOURCES}
    return jobs.build_warehouse(spark, bronze, root).to_frame(spark)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all nine sources and rebuild the warehouse; rows written per table."""
    root = new_run_root(spark, "full-refresh")
    return jobs.full_refresh(spark, source_dir, root, weather_cap=jobs.WEATHER_CAP).to_frame(spark)


def build_checked_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from rows that pass the row checks; rows kept and set aside per table."""
    bronze = {name: read_source(spark, source_dir, name) for name in SOURCES}
    return jobs.build_checked_warehouse(spark, bronze, new_run_root(spark, "checked-warehouse"))


def profile_stored_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then describe every column of its stored tables."""
    root = new_run_root(spark, "profiled-warehouse")
    jobs.build_warehouse(spark, {name: read_source(spark, source_dir, name) for name in SOURCES}, root)
    return jobs.profile_warehouse(spark, root)
