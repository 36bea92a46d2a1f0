"""Property tests: keyed operators agree with a plain-Python brute force on random
small tables that include NULL keys, exact repeats and late versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators.current import latest_per_key
from marketlake.sinks import tables

KEYS = st.sampled_from(["a", "b", " a", None])
ROW = st.tuples(KEYS, st.integers(0, 2), st.integers(0, 5), st.sampled_from([1.0, 2.5, None]))
SCHEMA = "k string, n bigint, t bigint, v double"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    # Rows sharing (k, n, t) are made identical, as the extract promises for versions.
    canon = {}
    out = []
    for k, n, t, v in rows:
        out.append(canon.setdefault((k, n, t), (k, n, t, v)))
    return spark.createDataFrame(out, SCHEMA), out


def _latest_brute(rows):
    best, nulls = {}, set()
    for row in rows:
        k, n, t, v = row
        if k is None:
            nulls.add(row)
        elif (k, n) not in best or t > best[(k, n)][2]:
            best[(k, n)] = row
    return Counter(list(best.values()) + list(nulls))


@SETTINGS
@given(st.lists(ROW, max_size=25))
def test_latest_per_key_matches_brute_force(spark, rows):
    df, canon = _frame(spark, rows)
    got = Counter(tuple(r) for r in latest_per_key(df, ("k", "n"), "t").collect())
    assert got == _latest_brute(canon)


@SETTINGS
@given(st.lists(ROW, max_size=12), st.lists(ROW, max_size=8))
def test_upsert_is_delete_then_insert_and_idempotent(spark, scratch, target_rows, batch_rows):
    target = f"{scratch}/prop-upsert/{dt.datetime.now().strftime('%H%M%S%f')}"
    tables.publish(spark.createDataFrame(target_rows, SCHEMA), target)
    batch = spark.createDataFrame(batch_rows, SCHEMA)
    tables.upsert(spark, target, batch, ["k", "n"])
    batch_keys = {(k, n) for k, n, _t, _v in batch_rows if k is not None}
    want = Counter([r for r in target_rows if r[0] is None or (r[0], r[1]) not in batch_keys] + batch_rows)
    assert Counter(tuple(r) for r in spark.read.parquet(target).collect()) == want
    if all(k is not None for k, *_ in batch_rows):
        tables.upsert(spark, target, batch, ["k", "n"])
        assert Counter(tuple(r) for r in spark.read.parquet(target).collect()) == want


def test_every_fact_time_is_in_the_time_dimension(spark):
    import os

    from marketlake.plans import models
    from marketlake.schemas import ORDER_TIME_COLUMNS

    source = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"
    fact = models.fact_orders(spark, source)
    instants = models.dim_time(spark, source).select("timestamp")
    for column in ORDER_TIME_COLUMNS:
        times = fact.select(fact[column].alias("timestamp")).where("timestamp is not null")
        assert times.join(instants, "timestamp", "left_anti").count() == 0, column
