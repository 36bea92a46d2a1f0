"""Readers (CSV, records feed, JDBC slicing) and operators (current versions, merges,
weather, approximate counts, conforming, streaming restarts)."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
import os
import random

import pytest

from marketlake.operators import conform, current, incremental, reports
from marketlake.schemas import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, WEATHER
from marketlake.sources import files
from marketlake.streaming import jobs as streams

from .helpers import frame


def jan(day: int) -> dt.datetime:
    return dt.datetime(2018, 1, day)


def test_csv_export_quoting_bom_and_nulls(spark, scratch):
    folder = f"{scratch}/csv"
    os.makedirs(folder, exist_ok=True)
    text = ('﻿product_category_name,product_category_name_english\r\n'
            'cama_mesa,"bed ""and"" table"\r\n'
            '"linha\nnova",home\r\n'
            'vazio,\r\n'
            'aspas,""')
    with open(f"{folder}/c.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = {r[0]: r[1] for r in files.read_csv_export(spark, folder, CATEGORIES).collect()}
    assert rows == {"cama_mesa": 'bed "and" table', "linha\nnova": "home", "vazio": None, "aspas": ""}


def test_latest_versions_with_repeats_and_null_keys(spark):
    base = {"order_id": "o1", "order_item_id": 1, "product_id": "p", "seller_id": "s"}
    df = frame(spark, ORDER_ITEMS, [
        {**base, "price": 1.0, "updated_at": jan(1)}, {**base, "price": 2.0, "updated_at": jan(3)},
        {**base, "price": 2.0, "updated_at": jan(3)}, {**base, "price": 1.5, "updated_at": jan(2)},
        {**base, "seller_id": None, "price": 9.0, "updated_at": jan(1)},
        {**base, "seller_id": None, "price": 9.0, "updated_at": jan(1)},
        {**base, "seller_id": None, "price": 8.0, "updated_at": jan(2)},
    ])
    got = sorted((r.seller_id or "", r.price) for r in current.latest_item_versions(df).collect())
    assert got == [("", 8.0), ("", 9.0), ("s", 2.0)]


def test_merge_items_is_idempotent_and_keeps_newest(spark, scratch):
    base = {"order_id": "o1", "order_item_id": 1, "product_id": "p", "seller_id": "s"}
    target = f"{scratch}/merge/current"
    incremental.merge_items(spark, target, frame(spark, ORDER_ITEMS, [{**base, "price": 2.0, "updated_at": jan(5)}]))
    late = frame(spark, ORDER_ITEMS, [{**base, "price": 1.0, "updated_at": jan(2)},
                                      {**base, "order_item_id": 2, "price": 3.0, "updated_at": jan(3)}])
    incremental.merge_items(spark, target, late)
    incremental.merge_items(spark, target, late)
    got = sorted((r.order_item_id, r.price) for r in incremental.read_current_items(spark, target).collect())
    assert got == [(1, 2.0), (2, 3.0)]
    assert incremental.read_high_water_mark(spark, target) == jan(5)


def test_small_months_get_exact_distinct_counts(spark):
    customers = frame(spark, CUSTOMERS, [{"customer_id": f"c{i}", "customer_unique_id": f"u{i % 37}"}
                                         for i in range(300)])
    orders = frame(spark, ORDERS, [{"order_id": f"o{i}", "customer_id": f"c{i}",
                                    "order_purchase_timestamp": "2018-01-02 00:00:00"} for i in range(300)])
    from marketlake.operators import silver
    got = reports.distinct_buyers_by_month_approx(silver.silver_orders(orders), silver.silver_customers(customers))
    assert [tuple(r) for r in got.collect()] == [("2018-01", 300, 37)]


def test_conform_fails_on_unconvertible_value(spark):
    loose = spark.createDataFrame([("x", "o1")], "order_item_id string, order_id string")
    with pytest.raises(Exception):
        conform.conform_source_schema(loose, ORDER_ITEMS.__class__(ORDER_ITEMS.fields[:2]), "2018-11-20 03:00:00") \
            .collect()


def test_item_landing_stream_restarts_without_doubling(spark, scratch):
    incoming, bronze, ckpt = f"{scratch}/stream/in", f"{scratch}/stream/bronze", f"{scratch}/stream/ckpt"
    t = dt.datetime(2018, 1, 1)
    rows = [{"order_id": f"o{i}", "order_item_id": 1, "product_id": "p", "seller_id": "s", "updated_at": t}
            for i in range(10)]
    frame(spark, ORDER_ITEMS, rows[:6]).coalesce(1).write.mode("append").parquet(incoming)
    streams.land_item_files(spark, incoming, bronze, ckpt).awaitTermination()
    streams.land_item_files(spark, incoming, bronze, ckpt).awaitTermination()
    frame(spark, ORDER_ITEMS, rows[6:] + rows[:1]).coalesce(1).write.mode("append").parquet(incoming)
    streams.land_item_files(spark, incoming, bronze, ckpt).awaitTermination()
    got = sorted(r.order_id for r in spark.read.parquet(bronze).collect())
    assert got == sorted([r["order_id"] for r in rows] + ["o0"])


def _files(folder):
    return sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))


def test_fact_refresh_rewrites_only_affected_months(spark, scratch):
    from marketlake.operators import gold, silver
    from marketlake.schemas import ORDER_PAYMENTS, ORDER_REVIEWS

    orders = silver.silver_orders(frame(spark, ORDERS, [
        {"order_id": o, "customer_id": "c", "order_purchase_timestamp": ts, "order_approved_at": ts,
         "order_estimated_delivery_date": ts}
        for o, ts in (("jan", "2018-01-05 10:00:00"), ("feb", "2018-02-05 10:00:00"))]))
    item = {"order_item_id": 1, "product_id": "p", "seller_id": "s", "shipping_limit_date": "2018-03-01 00:00:00",
            "price": 1.0, "freight_value": 1.0, "updated_at": jan(1)}
    before = frame(spark, ORDER_ITEMS, [{**item, "order_id": "jan"}, {**item, "order_id": "feb"}])
    arriving = frame(spark, ORDER_ITEMS, [{**item, "order_id": "feb", "order_item_id": 2, "updated_at": jan(9)}])
    payments = silver.silver_order_payments(frame(spark, ORDER_PAYMENTS, []))
    reviews = silver.silver_order_reviews(frame(spark, ORDER_REVIEWS, []))
    folder = f"{scratch}/fact-months/fact"
    incremental.store_fact(gold.fact_orders(orders, silver.silver_order_items(before), payments, reviews), folder)
    january = _files(f"{folder}/purchase_month=2018-01")
    months = incremental.refresh_fact_orders(
        spark, folder, arriving, orders, silver.silver_order_items(before.unionByName(arriving)), payments, reviews)
    assert months == ["2018-02"]
    assert _files(f"{folder}/purchase_month=2018-01") == january
    got = sorted(r.order_id for r in incremental.read_fact(spark, folder).collect())
    assert got == ["feb", "feb", "jan"]


def test_weather_landing_caps_to_earliest_rows(spark, scratch, caplog):
    from marketlake.plans import jobs

    # Made-up readings for the test: one station, five hours, one repeat.
    rows = [{"station_name": "s", "measurement_timestamp": f"2017-01-01T0{h}:00:00.000", "measurement_id": f"m{h}"}
            for h in (4, 0, 3, 1, 2)]
    rows.append(dict(rows[1]))
    feed = frame(spark, WEATHER, rows)
    root = f"{scratch}/cap"
    result = jobs.land_weather(spark, feed, root, station="s", start="2017-01-01T00:00:00",
                               end="2017-01-01T23:00:00", cap=3)
    assert "3 readings beyond the cap of 3 left out" in caplog.text
    got = sorted(r.measurement_id for r in jobs.read_bronze(spark, root, "weather").collect())
    assert result.rows == 3 and got == ["m0", "m0", "m1"]
    uncapped = jobs.land_weather(spark, feed, f"{scratch}/nocap", station="s", start="2017-01-01T00:00:00",
                                 end="2017-01-01T23:00:00", cap=100)
    assert uncapped.rows == 6


def test_warehouse_fact_can_be_refreshed_by_month(spark, scratch):
    from marketlake.operators import silver
    from marketlake.plans import jobs
    from marketlake.sources.files import read_source

    source = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    root = f"{scratch}/wh-refresh"
    raw = {name: read_source(spark, source, name) for name in jobs.SOURCES}
    report = jobs.build_warehouse(spark, raw, root)
    fact_rows = dict(((t, n) for _l, t, n in report.written))["fact_orders"]
    stored = spark.read.parquet(f"{root}/gold/fact_orders")
    assert stored.count() == fact_rows and "purchase_month" not in stored.columns
    folder = f"{root}/by-month/fact_orders"
    incremental.store_fact(stored, folder)
    items = silver.silver_order_items(raw["order_items"])
    before = Counter(tuple(r) for r in incremental.read_fact(spark, folder).collect())
    # Items of a few orders arrive again: their fact rows are recomputed unchanged.
    arriving = items.join(items.select("order_id").distinct().orderBy("order_id").limit(5), "order_id", "left_semi")
    months = incremental.refresh_fact_orders(
        spark, folder, arriving, silver.silver_orders(raw["orders"]), items,
        silver.silver_order_payments(raw["order_payments"]), silver.silver_order_reviews(raw["order_reviews"]))
    assert months and Counter(tuple(r) for r in incremental.read_fact(spark, folder).collect()) == before
