"""Payments over items, baskets and local weather on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

from marketlake.operators.baskets import products_bought_together, split_payments_over_items
from marketlake.operators.places import latest_readings, nearest_stations
from marketlake.operators.silver import silver_order_items, silver_order_payments
from marketlake.schemas import ORDER_ITEMS, ORDER_PAYMENTS

from .helpers import frame


def _items(spark, rows):
    keys = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    return silver_order_items(frame(spark, ORDER_ITEMS, [dict(zip(keys, r, strict=True)) for r in rows]))


def _payments(spark, rows):
    keys = ("order_id", "payment_sequential", "payment_type", "payment_value")
    return silver_order_payments(frame(spark, ORDER_PAYMENTS, [dict(zip(keys, r, strict=True)) for r in rows]))


def test_payment_shares_add_up_to_the_cent(spark):
    items = _items(spark, [
        ("a", 1, "p", "s", 1.0, 0.0), ("a", 2, "p", "s", 1.0, 0.0), ("a", 3, "p", "s", 1.0, 0.0),
        ("b", 1, "p", "s", -5.0, 1.0), ("b", 2, "p", "s", None, 1.0), ("c", 1, "p", "s", 3.0, 0.0), ("c", 2, "q", "s", -9.0, 0.0),
    ])
    payments = _payments(spark, [
        ("a", 1, "card", 1.0), ("a", 1, "card", 1.0), ("a", 2, None, -0.05), ("b", 1, "card", 0.03), ("c", 1, "x", None), ("d", 1, "card", 1.0),
    ])
    found = {(r.order_id, r.payment_type, r.order_item_id): r.amount for r in split_payments_over_items(items, payments).collect()}
    cents = lambda *n: [Decimal(k) / 100 for k in n]
    of = lambda order, kind: [found[k] for k in sorted(found, key=str) if k[:2] == (order, kind)]
    assert of("a", "card") == cents(34, 33, 33)
    assert of("a", None) == cents(-2, -2, -1)
    assert of("b", "card") == cents(2, 1)  # no positive weight: all weigh the same
    assert of("c", "x") == cents(0, 0)
    assert len(found) == 10


def test_a_huge_order_gives_every_pair_once(spark):
    rows = [("big", k, f"p{k:02}", "s", 1.0, 0.0) for k in range(30)] + [("small", 1, " p01", "s", 1.0, 0.0), ("small", 2, "p02 ", "s", 1.0, 0.0), ("one", 1, "p02", "s", 1.0, 0.0)]
    found = products_bought_together(_items(spark, rows), block=4).collect()
    assert Counter((r.product_a, r.product_b) for r in found) == Counter(combinations([f"p{k:02}" for k in range(30)], 2))
    twice = next(r for r in found if (r.product_a, r.product_b) == ("p01", "p02"))
    assert (twice.orders_together, twice.orders_a, twice.orders_b, twice.lift) == (2, 2, 3, 1.0)


def test_readings_carry_over_days_and_ties_go_to_the_smallest_id(spark):
    time = lambda text: dt.datetime.fromisoformat(text)
    readings = spark.createDataFrame([
        ("r2", "s", time("2018-01-01T10:00"), 2.0, 0.0), ("r1", "s", time("2018-01-01T10:00"), 1.0, None), ("r3", "s", time("2018-01-05T12:00"), 3.0, 0.0),
    ], "measurement_id string, station_name string, measured_at timestamp_ntz, air_temperature double, rain_intensity double")
    times = ["2018-01-01T09:59", "2018-01-01T10:00", "2018-01-04T00:00", "2018-01-05T11:59", "2018-01-05T12:30"]
    events = spark.createDataFrame([(k, "s", time(t)) for k, t in enumerate(times)], "k int, station_name string, at timestamp_ntz")
    found = {r.k: r.reading and r.reading.air_temperature for r in latest_readings(events, readings, "at").collect()}
    assert found == {0: None, 1: 1.0, 2: 1.0, 3: 1.0, 4: 3.0}


def test_nearest_station_needs_readings_and_a_valid_place(spark):
    places = "latitude double, longitude double"
    stations = spark.createDataFrame([("b", 0.0, 179.0), ("a", 0.0, -179.0), ("silent", 0.0, 180.0), ("nowhere", 95.0, 180.0)], f"station_name string, {places}")
    areas = spark.createDataFrame([("001", 0.0, 180.0), ("002", 0.0, 178.0), ("003", None, 1.0)], f"zip_area string, {places}")
    readings = spark.createDataFrame([("a",), ("b",), ("nowhere",)], "station_name string")
    found = {r.zip_area: (r.station_name, round(r.distance_km, 2)) for r in nearest_stations(areas, stations, readings).collect()}
    assert found["002"] == ("b", 111.19) and found["001"][1] == 111.19 and set(found) == {"001", "002"}
