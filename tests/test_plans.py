"""Plan shapes: models stay in the JVM, scans are shared and pruned as intended."""

from __future__ import annotations

import os

import pytest

from marketlake.operators import quality
from marketlake.plans import models, reports
from marketlake.plans.inputs import Inputs
from marketlake.sources.files import read_partition
from marketlake.sinks.tables import publish


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _source(folder="sf0.01"):
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{folder}"


def graded_suite(spark, source_dir):
    return quality.quality_suite(spark, Inputs(spark, source_dir).silver_tables())


MODEL_PLANS = [getattr(models, n) for n in (
    "silver_customers", "silver_orders", "silver_order_items", "dim_product", "dim_time", "fact_orders",
    "latest_item_versions")] + [graded_suite, reports.monthly_revenue, reports.seller_scorecard,
                                reports.buyer_profile_by_person, reports.cohort_retention]


@pytest.mark.parametrize("plan", MODEL_PLANS, ids=lambda p: p.__name__)
def test_no_python_evaluation_or_cartesian_product(spark, plan):
    text = _plan(plan(spark, _source()))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in text


def test_dim_time_reads_orders_once(spark):
    text = _plan(models.dim_time(spark, _source()))
    assert text.count("FileScan parquet") == 1


def test_silver_projection_prunes_columns(spark):
    df = models.silver_order_items(spark, _source()).select("order_id", "price")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,price:double>" in text


def test_latest_versions_limit_before_shuffle(spark):
    text = _plan(models.latest_item_versions(spark, _source()))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_partition_read_prunes_other_months(spark, scratch):
    folder = f"{scratch}/plan-parts/t"
    df = spark.createDataFrame([("a", "2018-01"), ("b", "2018-02")], "k string, m string")
    publish(df, folder, partition_by=["m"])
    part = read_partition(spark, folder, spark.createDataFrame([], "k string").schema, "m", "2018-02")
    text = _plan(part)
    assert "PartitionFilters: [isnotnull(m" in text and "2018-02" in text
    assert [tuple(r) for r in part.collect()] == [("b", "2018-02")]
