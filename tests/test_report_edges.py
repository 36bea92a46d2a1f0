"""Edge cases of the reports, on hand-made rows checked against sums worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlake.operators import gold, reports, silver
from marketlake.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)

from .helpers import frame


def test_payment_installment_profile_counts_and_reconciliation(spark):
    # Item and payment rows made up for the test: o1 matches, o2 is two cents off and paid
    # in two rows, o3 has no items, one row has no order id and one no instalment count.
    items = frame(spark, ORDER_ITEMS, [
        {"order_id": "o1", "order_item_id": 1, "price": 10.0, "freight_value": 2.0},
        {"order_id": "o2", "order_item_id": 1, "price": 5.0, "freight_value": 1.0},
        {"order_id": "o2", "order_item_id": 2, "price": 5.0, "freight_value": 1.0},
    ])
    pays = frame(spark, ORDER_PAYMENTS, [
        {"order_id": "o1", "payment_sequential": 1, "payment_type": "credit_card",
         "payment_installments": 3, "payment_value": 12.0},
        {"order_id": "o2", "payment_sequential": 1, "payment_type": "credit_card",
         "payment_installments": 3, "payment_value": 6.0},
        {"order_id": "o2", "payment_sequential": 2, "payment_type": "credit_card",
         "payment_installments": 3, "payment_value": 6.02},
        {"order_id": "o3", "payment_sequential": 1, "payment_type": "credit_card",
         "payment_installments": 3, "payment_value": 4.0},
        {"order_id": None, "payment_sequential": 1, "payment_type": "credit_card",
         "payment_installments": 3, "payment_value": 1.0},
        {"order_id": "o1", "payment_sequential": 2, "payment_type": "voucher",
         "payment_installments": None, "payment_value": 0.0},
    ])
    out = reports.payment_installment_profile(
        silver.silver_order_items(items), silver.silver_order_payments(pays)
    ).collect()
    got = {(r.payment_type, r.payment_installments): r for r in out}
    assert set(got) == {("credit_card", 3), ("voucher", None)}

    card = got[("credit_card", 3)]
    assert (card.payments, card.orders) == (5, 3)
    assert card.total_value == Decimal("29.02")
    assert (card.compared_orders, card.mismatched_orders) == (2, 1)
    assert card.mismatch_share == 0.5

    voucher = got[("voucher", None)]
    assert (voucher.payments, voucher.orders, voucher.compared_orders, voucher.mismatched_orders) == (1, 1, 1, 0)
    assert voucher.mismatch_share == 0.0


def test_payment_installment_profile_share_is_null_when_nothing_compared(spark):
    # A payment row made up for the test, for an order with no items.
    items = frame(spark, ORDER_ITEMS, [])
    pays = frame(spark, ORDER_PAYMENTS, [
        {"order_id": "o9", "payment_sequential": 1, "payment_type": "boleto",
         "payment_installments": 1, "payment_value": 7.5},
    ])
    (row,) = reports.payment_installment_profile(
        silver.silver_order_items(items), silver.silver_order_payments(pays)
    ).collect()
    assert (row.compared_orders, row.mismatched_orders) == (0, 0)
    assert row.mismatch_share is None


def test_review_score_by_lateness_weights_every_matched_review(spark):
    # Orders and reviews made up for the test: "late" is two days late and listed twice,
    # "early" is a day early with one unscored review, "open" is not delivered, and one
    # review names an order that does not exist.
    orders = frame(spark, ORDERS, [
        {"order_id": "late", "order_delivered_customer_date": "2017-05-12 10:00:00",
         "order_estimated_delivery_date": "2017-05-10 00:00:00"},
        {"order_id": "late", "order_delivered_customer_date": "2017-05-12 10:00:00",
         "order_estimated_delivery_date": "2017-05-10 00:00:00"},
        {"order_id": "early", "order_delivered_customer_date": "2017-05-09 23:00:00",
         "order_estimated_delivery_date": "2017-05-10 00:00:00"},
        {"order_id": "open", "order_estimated_delivery_date": "2017-05-10 00:00:00"},
    ])
    reviews = frame(spark, ORDER_REVIEWS, [
        {"review_id": "r1", "order_id": "late", "review_score": 1},
        {"review_id": "r2", "order_id": "late", "review_score": 4},
        {"review_id": "r3", "order_id": "early", "review_score": 5},
        {"review_id": "r4", "order_id": "early", "review_score": None},
        {"review_id": "r5", "order_id": "open", "review_score": 2},
        {"review_id": "r6", "order_id": "ghost", "review_score": 1},
    ])
    out = reports.review_score_by_lateness(silver.silver_order_reviews(reviews), silver.silver_orders(orders))
    got = {r.days_late: (r.reviews, r.avg_score, r.low_scores) for r in out.collect()}
    assert got == {2: (4, 2.5, 2), -1: (2, 5.0, 0), None: (1, 2.0, 1)}


def test_freight_by_state_lane_weighs_only_weighed_products(spark):
    # Marketplace rows made up for the test: order o1 ships three items of a 2 kg product
    # and one of a product without weight from an SP seller to an RJ buyer; order o2's
    # seller is missing from the seller table (padded id in the item row).
    items = frame(spark, ORDER_ITEMS, [
        {"order_id": "o1", "order_item_id": n, "product_id": "heavy", "seller_id": "s1", "freight_value": 3.0}
        for n in (1, 2, 3)
    ] + [
        {"order_id": "o1", "order_item_id": 4, "product_id": "light", "seller_id": "s1", "freight_value": 1.5},
        {"order_id": "o2", "order_item_id": 1, "product_id": " heavy ", "seller_id": "s9", "freight_value": 4.0},
    ])
    sellers = frame(spark, SELLERS, [{"seller_id": "s1", "seller_state": "SP"}])
    orders = frame(spark, ORDERS, [{"order_id": "o1", "customer_id": "c1"}, {"order_id": "o2", "customer_id": "c1"}])
    customers = frame(spark, CUSTOMERS, [{"customer_id": "c1", "customer_state": "RJ"}])
    products = frame(spark, PRODUCTS, [
        {"product_id": "heavy", "product_weight_g": 2000},
        {"product_id": "light", "product_weight_g": None},
    ])
    out = reports.freight_by_state_lane(
        silver.silver_order_items(items),
        silver.silver_sellers(sellers),
        silver.silver_orders(orders),
        silver.silver_customers(customers),
        silver.silver_products(products),
    ).collect()
    got = {(r.seller_state, r.customer_state): r for r in out}
    assert set(got) == {("SP", "RJ"), (None, "RJ")}

    sp = got[("SP", "RJ")]
    assert (sp.items, sp.freight_total, sp.weighed_items) == (4, Decimal("10.50"), 3)
    assert sp.weight_kg == 6.0 and sp.freight_per_kg == 1.5

    unknown = got[(None, "RJ")]
    assert (unknown.items, unknown.weighed_items, unknown.weight_kg, unknown.freight_per_kg) == (1, 1, 2.0, 2.0)


def test_category_seasonality_folds_years_into_month_of_year(spark):
    # Orders, items and products made up for the test: toys sell in January of two years
    # and in March; an untranslated product forms the NULL category.
    orders = frame(spark, ORDERS, [
        {"order_id": "a", "order_purchase_timestamp": "2017-01-05 10:00:00"},
        {"order_id": "b", "order_purchase_timestamp": "2018-01-20 10:00:00"},
        {"order_id": "c", "order_purchase_timestamp": "2018-03-02 10:00:00"},
    ])
    items = frame(spark, ORDER_ITEMS, [
        {"order_id": "a", "order_item_id": 1, "product_id": "t", "price": 10.0},
        {"order_id": "b", "order_item_id": 1, "product_id": "t", "price": 20.0},
        {"order_id": "c", "order_item_id": 1, "product_id": "t", "price": 10.0},
        {"order_id": "c", "order_item_id": 2, "product_id": "x", "price": 5.0},
    ])
    products = frame(spark, PRODUCTS, [
        {"product_id": "t", "product_category_name": "brinquedos"},
        {"product_id": "x", "product_category_name": "sem_nome"},
    ])
    categories = frame(spark, CATEGORIES, [{"product_category_name": "brinquedos", "product_category_name_english": "toys"}])
    dim = gold.dim_product(silver.silver_products(products), silver.silver_categories(categories))
    out = reports.category_seasonality(silver.silver_orders(orders), silver.silver_order_items(items), dim).collect()
    got = {(r.month_of_year, r.category): (r.items, r.revenue, r.revenue_share) for r in out}
    assert got == {
        (1, "toys"): (2, Decimal("30.00"), 0.75),
        (3, "toys"): (1, Decimal("10.00"), 0.25),
        (3, None): (1, Decimal("5.00"), 1.0),
    }
