"""The building-block operations of the models, each run on its own over the tables.

Every function applies the same helper a model or check uses (a filter, join,
aggregation, limit, union or column function) to whole tables, so each operation
can be inspected, timed and tested in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (
    clean_upper,
    default_zip,
    padded_month,
    padded_weekday,
    parse_time,
    seconds_with_fraction,
    strip_spaces,
    to_cents,
)
from ..operators import gold, quality, weather
from ..operators.silver import PRODUCT_MEASURES
from ..schemas import SOURCES
from . import jobs
from .inputs import Inputs


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their measure columns picked, ordered and renamed (lenght -> length)."""
    raw = Inputs(spark, source_dir).raw("products")
    return raw.select("product_id", *[F.col(src).alias(dst) for src, dst in PRODUCT_MEASURES])


def filter_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with purchase, approval and estimated-delivery times all present."""
    return gold.qualifying_orders(Inputs(spark, source_dir).orders)


def filter_non_blank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose product and seller ids are not empty after stripping spaces."""
    return gold.qualifying_items(Inputs(spark, source_dir).order_items)


def filter_equals_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings of one station within a time window, both ends included."""
    feed = Inputs(spark, source_dir).raw("weather")
    return weather.station_window(feed, jobs.WEATHER_STATION, jobs.WEATHER_START, jobs.WEATHER_END)


def filter_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows whose price is below zero."""
    return quality.check_price_non_negative(Inputs(spark, source_dir).order_items)


def filter_any_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders where any of five milestone comparisons fails; NULL sides never match."""
    return quality.check_order_chronology(Inputs(spark, source_dir).orders)


def join_left_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with their English category looked up, unmatched products kept."""
    return Inputs(spark, source_dir).dim_product


def join_left_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to items, payments and reviews; rows multiply per combination."""
    i = Inputs(spark, source_dir)
    return gold.fact_orders(i.orders, i.order_items, i.order_payments, i.order_reviews)


def join_inner_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order present on both sides: item total paired with payment total."""
    i = Inputs(spark, source_dir)
    return quality.order_totals(i.order_items, i.order_payments)


def agg_group_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact decimal sum of price plus freight per order."""
    items = Inputs(spark, source_dir).order_items
    return items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("total_amount"))


def agg_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct payment types."""
    return gold.dim_payment(Inputs(spark, source_dir).order_payments)


def agg_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw commerce table."""
    i = Inputs(spark, source_dir)
    counts = [
        i.raw(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(source.file).alias("table_name"), "rows")
        for name, source in SOURCES.items()
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def limit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather window capped at its row limit, earliest readings first."""
    return weather.cap_earliest(filter_equals_between(spark, source_dir), jobs.WEATHER_CAP)


def union_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-NULL instants over the five order milestone columns."""
    return gold.order_instants(Inputs(spark, source_dir).orders)


def fn_coalesce(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer zip prefixes with '00000' for missing ones."""
    raw = Inputs(spark, source_dir).raw("customers")
    return raw.select("customer_id", default_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"))


def fn_nullif(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item freight with zero cents turned into NULL."""
    items = Inputs(spark, source_dir).order_items
    zero = F.lit(0).cast("decimal(10,2)")
    return items.select("order_id", "order_item_id", F.nullif(F.col("freight_value"), zero).alias("freight_value"))


def fn_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item product and seller ids stripped of leading and trailing spaces."""
    raw = Inputs(spark, source_dir).raw("order_items")
    return raw.select("order_id", "order_item_id", strip_spaces("product_id").alias("product_id"),
                      strip_spaces("seller_id").alias("seller_id"))


def fn_upper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer city and state stripped and upper-cased."""
    raw = Inputs(spark, source_dir).raw("customers")
    return raw.select("customer_id", clean_upper("customer_city").alias("customer_city"),
                      clean_upper("customer_state").alias("customer_state"))


def fn_cast_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review creation and answer texts parsed as zone-less times."""
    raw = Inputs(spark, source_dir).raw("order_reviews")
    return raw.select(
        "review_id",
        parse_time("review_creation_date", "order_reviews.review_creation_date").alias("review_creation_date"),
        parse_time("review_answer_timestamp", "order_reviews.review_answer_timestamp").alias(
            "review_answer_timestamp"),
    )


def fn_cast_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment values as exact cents."""
    raw = Inputs(spark, source_dir).raw("order_payments")
    return raw.select("order_id", "payment_sequential",
                      to_cents("payment_value", "order_payments.payment_value").alias("payment_value"))


def _instants(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.order_instants(Inputs(spark, source_dir).orders)


def fn_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month and day of every order milestone instant."""
    ts = F.col("timestamp")
    return _instants(spark, source_dir).select(
        ts, F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"))


def fn_time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour, minute and second with its fraction of every order milestone instant."""
    ts = F.col("timestamp")
    return _instants(spark, source_dir).select(
        ts, F.hour(ts).alias("hour"), F.minute(ts).alias("minute"), seconds_with_fraction(ts).alias("second"))


def fn_day_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """English weekday name, padded to nine characters, of every milestone instant."""
    return _instants(spark, source_dir).select("timestamp", padded_weekday("timestamp").alias("day_of_week"))


def fn_month_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """English month name, padded to nine characters, of every milestone instant."""
    return _instants(spark, source_dir).select("timestamp", padded_month("timestamp").alias("month_name"))


def fn_decimal_math(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order on both sides: exact absolute difference of item and payment totals."""
    totals = join_inner_aggregates(spark, source_dir)
    return totals.select(
        "order_id", F.abs(F.col("total_amount") - F.col("total_payment")).alias("difference"))
