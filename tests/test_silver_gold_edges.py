"""Edge cases of the silver cleaning rules and the gold models, on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.operators import gold, silver
from marketlake.schemas import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS, PRODUCTS

from .helpers import frame

T0 = "2018-01-10 10:00:00"


def test_zip_default_and_text_cleaning(spark):
    # Buyer rows made up for the test.
    df = frame(spark, CUSTOMERS, [
        {"customer_id": "a", "customer_zip_code_prefix": None, "customer_city": " são paulo ", "customer_state": " sp"},
        {"customer_id": "b", "customer_zip_code_prefix": "", "customer_city": "rio\t", "customer_state": "rj "},
        {"customer_id": "c", "customer_zip_code_prefix": "123", "customer_city": " x", "customer_state": None},
    ])
    got = {r.customer_id: r for r in silver.silver_customers(df).collect()}
    assert got["a"].customer_zip_code_prefix == "00000"
    assert got["b"].customer_zip_code_prefix == ""
    assert got["c"].customer_zip_code_prefix == "123"
    assert got["a"].customer_city == "SÃO PAULO" and got["a"].customer_state == "SP"
    assert got["b"].customer_city == "RIO\t" and got["b"].customer_state == "RJ"
    assert got["c"].customer_city == " X" and got["c"].customer_state is None


def _items(spark, rows):
    base = {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1",
            "shipping_limit_date": T0, "price": 1.0, "freight_value": 1.0}
    return frame(spark, ORDER_ITEMS, [{**base, **r} for r in rows])


def test_money_rounds_half_away_from_zero(spark):
    df = _items(spark, [{"order_item_id": i, "price": p} for i, p in
                        enumerate([58.9, 1.005, -0.125, 108.08000183105469, None])])
    prices = [r.price for r in silver.silver_order_items(df).orderBy("order_item_id").collect()]
    assert prices == [Decimal("58.90"), Decimal("1.01"), Decimal("-0.13"), Decimal("108.08"), None]


def test_money_overflow_fails(spark):
    with pytest.raises(Exception):
        silver.silver_order_items(_items(spark, [{"price": 1e8}])).collect()


def test_empty_order_time_is_null_but_blank_fails(spark):
    ok = frame(spark, ORDERS, [{"order_id": "o1", "order_purchase_timestamp": "", "order_approved_at": None}])
    row = silver.silver_orders(ok).first()
    assert row.order_purchase_timestamp is None and row.order_approved_at is None
    bad = frame(spark, ORDERS, [{"order_id": "o1", "order_purchase_timestamp": " "}])
    with pytest.raises(Exception):
        silver.silver_orders(bad).collect()


def test_empty_item_and_review_times_fail(spark):
    with pytest.raises(Exception):
        silver.silver_order_items(_items(spark, [{"shipping_limit_date": ""}])).collect()
    reviews = frame(spark, ORDER_REVIEWS, [{"review_id": "r", "review_creation_date": ""}])
    with pytest.raises(Exception):
        silver.silver_order_reviews(reviews).collect()


def test_times_are_not_shifted_by_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = frame(spark, ORDERS, [{"order_id": "o1", "order_purchase_timestamp": "2017-10-15 00:30:00"}])
        orders = silver.silver_orders(df)
        assert orders.first().order_purchase_timestamp == dt.datetime(2017, 10, 15, 0, 30)
        row = gold.dim_time(orders).first()
        assert (row.hour, row.day, row.day_of_week) == (0, 15, "Sunday   ")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_dim_time_one_row_per_instant_with_fraction_and_padded_names(spark):
    df = frame(spark, ORDERS, [
        {"order_id": "o1", "order_purchase_timestamp": "2018-05-07 01:02:03.5",
         "order_approved_at": "2018-05-07 01:02:03.5"},
        {"order_id": "o2", "order_delivered_carrier_date": "2018-09-05 00:00:00"},
    ])
    rows = {r.timestamp: r for r in gold.dim_time(silver.silver_orders(df)).collect()}
    assert len(rows) == 2
    r = rows[dt.datetime(2018, 5, 7, 1, 2, 3, 500000)]
    assert (r.year, r.month, r.day, r.hour, r.minute) == (2018, 5, 7, 1, 2)
    assert r.second == Decimal("3.500000")
    assert r.day_of_week == "Monday   " and r.month_name == "May      "
    w = rows[dt.datetime(2018, 9, 5)]
    assert w.day_of_week == "Wednesday" and w.month_name == "September"


def _order(**kw):
    base = {"order_id": "o1", "customer_id": "c1", "order_status": "delivered",
            "order_purchase_timestamp": T0, "order_approved_at": T0, "order_estimated_delivery_date": T0}
    return {**base, **kw}


def _fact(spark, orders, items, payments=(), reviews=()):
    return gold.fact_orders(
        silver.silver_orders(frame(spark, ORDERS, orders)),
        silver.silver_order_items(_items(spark, items)),
        silver.silver_order_payments(frame(spark, ORDER_PAYMENTS, list(payments))),
        silver.silver_order_reviews(frame(spark, ORDER_REVIEWS, list(reviews))),
    ).collect()


def test_fact_fans_out_items_payments_reviews(spark):
    pays = [{"order_id": "o1", "payment_sequential": i, "payment_type": "voucher", "payment_value": 1.0}
            for i in range(3)]
    revs = [{"review_id": f"r{i}", "order_id": "o1", "review_score": 5} for i in range(2)]
    rows = _fact(spark, [_order()], [{"order_item_id": 1}, {"order_item_id": 2}], pays, revs)
    assert len(rows) == 12


def test_fact_keeps_identical_rows_with_null_payment_and_review(spark):
    rows = _fact(spark, [_order()], [{"order_item_id": 1}, {"order_item_id": 2}])
    assert len(rows) == 2 and rows[0] == rows[1]
    assert rows[0].payment_type is None and rows[0].review_score is None


def test_fact_drops_orders_without_qualifying_items_or_approval(spark):
    orders = [_order(order_id="none"), _order(order_id="blank"), _order(order_id="unapproved", order_approved_at=""),
              _order(order_id="canceled", order_status="canceled")]
    items = [{"order_id": "blank", "product_id": " ", "seller_id": "s"},
             {"order_id": "blank", "product_id": "p", "seller_id": ""},
             {"order_id": "unapproved"}, {"order_id": "canceled"}]
    rows = _fact(spark, orders, items)
    assert [r.order_id for r in rows] == ["canceled"]


def test_fact_strips_ids_keeps_zero_price_and_nulls_zero_freight(spark):
    items = [{"order_item_id": 1, "product_id": " p1 ", "seller_id": "s1 ", "price": 0.0, "freight_value": 0.0},
             {"order_item_id": 2, "freight_value": 0.004}]
    rows = sorted(_fact(spark, [_order()], items), key=lambda r: r.price)
    assert rows[0].product_id == "p1" and rows[0].seller_id == "s1"
    assert rows[0].price == Decimal("0.00") and rows[0].freight_value is None
    assert rows[1].freight_value is None


def test_dim_product_keeps_untranslated_and_null_categories(spark):
    products = frame(spark, PRODUCTS, [{"product_id": "a", "product_category_name": "casa"},
                                       {"product_id": "b", "product_category_name": "nada"},
                                       {"product_id": "c"}])
    cats = frame(spark, CATEGORIES, [{"product_category_name": "casa", "product_category_name_english": "home"}])
    got = {r.product_id: r.product_category_name_english
           for r in gold.dim_product(silver.silver_products(products), silver.silver_categories(cats)).collect()}
    assert got == {"a": "home", "b": None, "c": None}


def test_dim_payment_counts_null_and_case_variants(spark):
    pays = frame(spark, ORDER_PAYMENTS, [{"payment_type": t} for t in ["credit_card", "CREDIT_CARD", None, None]])
    assert gold.dim_payment(pays).count() == 3
