"""Data-quality checks and the graded suite as plans over a source folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..schemas import SOURCES
from .inputs import Inputs

log = logging.getLogger(__name__)


def _silver(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return Inputs(spark, source_dir).silver_tables()


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    i = Inputs(spark, source_dir)
    return {name: i.raw(name) for name in SOURCES}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of each declared not-null column; one scan per table. '' is not NULL."""
    return quality.check_not_null(_silver(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each non-NULL value held by more than one row of a declared unique column."""
    return quality.check_unique(_silver(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct non-NULL value outside its accepted list, case-sensitive, with its rows."""
    return quality.check_accepted_values(_silver(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values with no parent across the declared relationships; NULL passes."""
    return quality.check_relationships(_silver(spark, source_dir))


def check_price_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver item rows with a negative price; zero and NULL pass."""
    return quality.check_price_non_negative(Inputs(spark, source_dir).order_items)


def check_payments_match_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose item and payment totals differ by more than one cent."""
    i = Inputs(spark, source_dir)
    return quality.check_payments_match_items(i.order_items, i.order_payments)


def check_order_chronology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose delivery milestones are out of order, once each."""
    return quality.check_order_chronology(Inputs(spark, source_dir).orders)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source key values held by more than one row or with a NULL part, per raw table."""
    return quality.check_primary_key(_raw(spark, source_dir))


def check_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column with values over its declared limit: limit, rows over it, longest."""
    return quality.check_max_length(_raw(spark, source_dir))


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade every declared check pass, warn or fail; failed checks are logged as an error.

    The result has one row per declared check, so it is evaluated here, once.
    """
    graded = quality.quality_suite(spark, _silver(spark, source_dir))
    rows = graded.collect()
    failed = sorted(f"{r['check']}:{r['table_name']}.{r['column_name']}" for r in rows if r["status"] == "fail")
    if failed:
        log.error("quality suite failed: %s", ", ".join(failed))
    return spark.createDataFrame(rows, graded.schema)
