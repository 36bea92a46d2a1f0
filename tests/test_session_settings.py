"""Results do not depend on the caller's session zone or ANSI setting."""

from __future__ import annotations

import os

import pytest

from marketlake.operators import silver
from marketlake.operators.reference import reference_sql
from marketlake.plans import checks, landing, models, operations, reports, storage
from marketlake.schemas import ORDER_ITEMS, ORDERS

from .conftest import assert_same_rows, duck
from .helpers import frame

PLAN_MODULES = (models, checks, reports, landing, storage, operations)
STATEMENTS = reference_sql()


def _plan(name):
    return next(getattr(m, name) for m in PLAN_MODULES if hasattr(m, name))


@pytest.fixture
def sao_paulo(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.fixture
def ansi_off(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", previous)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_same_rows_in_another_session_zone(sao_paulo, name):
    source = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"
    df = _plan(name)(sao_paulo, source)
    assert_same_rows(df.collect(), duck(source).execute(STATEMENTS[name]).fetchall(), name)


def test_bad_text_still_fails_with_ansi_off(ansi_off):
    with pytest.raises(Exception):
        silver.silver_orders(frame(ansi_off, ORDERS, [{"order_id": "o", "order_approved_at": " "}])).collect()
    with pytest.raises(Exception):
        silver.silver_order_items(frame(ansi_off, ORDER_ITEMS, [{"order_id": "o", "price": 1e9}])).collect()
    ok = silver.silver_orders(frame(ansi_off, ORDERS, [{"order_id": "o", "order_approved_at": ""}])).first()
    assert ok.order_approved_at is None


def test_day_differences_across_a_daylight_saving_gap(sao_paulo):
    from pyspark.sql import functions as F

    from marketlake.functions.columns import days_between, epoch_micros

    # 2017-10-15 00:00 does not exist on São Paulo clocks; zone-less values ignore that.
    df = sao_paulo.createDataFrame([("2017-10-15 00:00:00", "2017-10-16 00:00:00.5")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    row = df.select(days_between("b", "a").alias("d"), epoch_micros("a").alias("m")).first()
    assert row.d == pytest.approx(1 + 0.5 / 86400)
    assert row.m == 1508025600 * 1_000_000


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_same_rows_with_ansi_off(ansi_off, name):
    source = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"
    df = _plan(name)(ansi_off, source)
    assert_same_rows(df.collect(), duck(source).execute(STATEMENTS[name]).fetchall(), name)
