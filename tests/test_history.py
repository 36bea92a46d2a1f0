"""Figures as of past days, causes of mismatches and late deliveries, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.operators.history import daily_order_backlog, revenue_restatements
from marketlake.operators.lateness import SPLIT_TIME, predict_late_deliveries
from marketlake.operators.mismatches import explain_payment_mismatches
from marketlake.operators.silver import silver_orders
from marketlake.plans.inputs import Inputs
from marketlake.schemas import ORDER_ITEMS, ORDER_PAYMENTS, ORDERS

from .helpers import frame

TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")


def _orders(spark, *rows):
    """Orders from an id, a status and the days of January 2018 of their milestones."""
    time = lambda day: day and f"2018-01-{day:02} 12:00:00"
    return silver_orders(frame(spark, ORDERS, [
        {"order_id": order, "order_status": status, **dict(zip(TIMES, map(time, days), strict=True))} for order, status, *days in rows
    ]))


def test_an_order_counts_at_its_furthest_milestone_only(spark):
    orders = _orders(
        spark,
        ("a", "delivered", 1, 2, 3, 5, 4),
        ("skips approval", None, 2, None, 3, None, None),
        ("approved after hand-over", "shipped", 1, 4, 2, None, 1),
        ("left out", "canceled", 1, None, None, None, 1),
        ("no purchase", "created", None, 1, None, None, 1),
        ("last", "created", 6, 3, None, None, None),
    )
    found = {r.day.day: tuple(r)[1:] for r in daily_order_backlog(orders).collect()}
    assert found == {1: (2, 0, 0, 1), 2: (1, 1, 1, 1), 3: (0, 0, 3, 1), 4: (0, 0, 3, 2), 5: (0, 0, 2, 1), 6: (0, 1, 2, 1)}
    assert daily_order_backlog(orders.limit(0)).count() == 0


def _items(spark, *rows):
    """Raw items from order, item number, price and the time of the last update."""
    return frame(spark, ORDER_ITEMS, [
        {"order_id": o, "order_item_id": k, "product_id": "p", "seller_id": "s", "price": price, "freight_value": 0.0, "updated_at": at} for o, k, price, at in rows
    ])


def test_revenue_moves_when_a_correction_becomes_known(spark):
    at = lambda month, day=1: dt.datetime(2018, month, day)
    items = _items(
        spark, ("a", 1, 10.0, at(1, 5)), ("a", 1, 10.0, at(1, 5)), ("a", 1, 11.0, at(3)), ("a", 1, 12.0, at(3, 31)), ("a", 2, 5.0, None),
        ("a", 3, None, at(2)), ("a", 4, 7.0, dt.datetime(2017, 12, 1)), ("unknown", 1, 99.0, at(4)),
    )
    found = [tuple(r) for r in revenue_restatements(_orders(spark, ("a", "x", 9, None, None, None, None)), items).orderBy("reported_month").collect()]
    assert found == [
        ("2018-01", "2018-01", 3, Decimal(22)), ("2018-01", "2018-02", 4, Decimal(22)), ("2018-01", "2018-03", 4, Decimal(24)), ("2018-01", "2018-04", 4, Decimal(24)),
    ]


def test_causes_of_mismatches_in_order(spark):
    new, old = dt.datetime(2018, 2, 1), dt.datetime(2018, 1, 1)
    items = _items(
        spark, ("copies", 1, 10.0, old), ("copies", 1, 10.0, old), ("newest", 1, 10.0, old), ("newest", 1, 12.0, new), ("oldest", 1, 10.0, None), ("oldest", 1, 12.0, new),
        ("interest", 1, 10.0, old), ("less", 1, 10.0, old), ("right", 1, 10.0, old), ("no price", 1, None, old),
    )
    paid = [("copies", 10.0, 1), ("newest", 12.0, 1), ("oldest", 10.0, 1), ("interest", 11.0, 3), ("less", 9.0, 3), ("right", 10.01, 1), ("no price", 5.0, 1), ("no items", 5.0, 1)]
    payments = frame(spark, ORDER_PAYMENTS, [{"order_id": o, "payment_sequential": 1, "payment_value": v, "payment_installments": n} for o, v, n in paid])
    found = {r.order_id: (r.cause, r.difference) for r in explain_payment_mismatches(items, payments).collect()}
    assert found == {
        "copies": ("copies", 0), "newest": ("corrections", 0), "oldest": ("corrections", -2), "interest": ("interest", 1), "less": ("unexplained", -1),
    }


def _late_probabilities(i, orders):
    rows = predict_late_deliveries(orders, i.customers, i.current_items, i.sellers, i.products).collect()
    return {r.order_id: r.late_probability for r in rows}


def test_late_orders_score_higher_and_later_milestones_change_nothing(spark, sf001):
    i = Inputs(spark, sf001)
    found = _late_probabilities(i, i.orders)
    new = i.orders.where(F.col("order_purchase_timestamp") >= F.lit(SPLIT_TIME).cast("timestamp_ntz"))
    assert len(found) == new.count() and all(0 <= p <= 1 for p in found.values())

    arrived = new.where("order_delivered_customer_date is not null and order_estimated_delivery_date is not null")
    outcomes = arrived.select("order_id", F.expr("date(order_delivered_customer_date) > date(order_estimated_delivery_date)").alias("late")).collect()
    late, punctual = ([found[r.order_id] for r in outcomes if r.late == side] for side in (True, False))
    higher = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert higher >= 0.75 * len(late) * len(punctual)

    is_new = F.col("order_purchase_timestamp") >= F.lit(SPLIT_TIME).cast("timestamp_ntz")
    changed = i.orders.withColumns({
        "order_status": F.when(is_new, "lost").otherwise(F.col("order_status")),
        **{c: F.when(~is_new, F.col(c)) for c in ("order_delivered_carrier_date", "order_delivered_customer_date")},
    })
    again = _late_probabilities(i, changed)
    assert again.keys() == found.keys() and all(abs(again[k] - found[k]) < 1e-9 for k in found)


def test_scores_need_no_functions_beside_sparks_own(spark, sf001):
    i = Inputs(spark, sf001)
    scored = predict_late_deliveries(i.orders, i.customers, i.current_items, i.sellers, i.products)
    assert "UDF(" not in scored._jdf.queryExecution().optimizedPlan().toString()
    # Items and orders are joined once, before the model learns, and not again for the scores.
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()


def test_without_past_deliveries_every_order_scores_the_same(spark, sf001):
    i = Inputs(spark, sf001)
    new = i.orders.where(F.col("order_purchase_timestamp") >= F.lit(SPLIT_TIME).cast("timestamp_ntz"))
    assert set(_late_probabilities(i, new).values()) == {0.5}
