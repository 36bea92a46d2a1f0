"""Edge cases of the data-quality checks and the graded suite."""

from __future__ import annotations

from marketlake.operators import quality, silver
from marketlake.schemas import (
    CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS, PRODUCTS, SELLERS,
)

from .helpers import frame

T0 = "2018-01-10 10:00:00"


def _clean_tables(spark):
    """A small warehouse that passes every check."""
    raw = {
        "customers": frame(spark, CUSTOMERS, [{"customer_id": "c1", "customer_unique_id": "u1",
                                               "customer_zip_code_prefix": "1", "customer_city": "x",
                                               "customer_state": "SP"}]),
        "sellers": frame(spark, SELLERS, [{"seller_id": "s1", "seller_zip_code_prefix": "1", "seller_city": "x",
                                           "seller_state": "RJ"}]),
        "products": frame(spark, PRODUCTS, [{"product_id": "p1", "product_category_name": "casa"}]),
        "categories": frame(spark, CATEGORIES, [{"product_category_name": "casa",
                                                 "product_category_name_english": "home"}]),
        "orders": frame(spark, ORDERS, [{"order_id": "o1", "customer_id": "c1", "order_status": "delivered",
                                         "order_purchase_timestamp": T0}]),
        "order_items": frame(spark, ORDER_ITEMS, [{"order_id": "o1", "order_item_id": 1, "product_id": "p1",
                                                   "seller_id": "s1", "shipping_limit_date": T0, "price": 90.0,
                                                   "freight_value": 10.0}]),
        "order_payments": frame(spark, ORDER_PAYMENTS, [{"order_id": "o1", "payment_sequential": 1,
                                                         "payment_type": "boleto", "payment_value": 100.0}]),
        "order_reviews": frame(spark, ORDER_REVIEWS, [{"review_id": "r1", "order_id": "o1", "review_score": 5}]),
    }
    return raw


def _silver(raw):
    return {name: silver.SILVER_MODELS[name](df) for name, df in raw.items()}


def test_clean_warehouse_passes_every_check(spark):
    graded = quality.quality_suite(spark, _silver(_clean_tables(spark))).collect()
    assert len(graded) == 51
    assert {r.status for r in graded} == {"pass"}
    quality.raise_if_failed(quality.quality_suite(spark, _silver(_clean_tables(spark))))


def test_only_broken_category_link_warns_and_suite_passes(spark):
    raw = _clean_tables(spark)
    raw["products"] = frame(spark, PRODUCTS, [{"product_id": "p1", "product_category_name": "sem_nome"}])
    graded = quality.quality_suite(spark, _silver(raw))
    statuses = [(r.check, r.table_name, r.column_name, r.status) for r in graded.where("status <> 'pass'").collect()]
    assert statuses == [("relationships", "products", "product_category_name", "warn")]
    quality.raise_if_failed(graded)


def test_nulls_pass_unique_accepted_and_relationship_checks(spark):
    raw = _clean_tables(spark)
    raw["order_reviews"] = frame(spark, ORDER_REVIEWS, [{"review_id": None, "order_id": None, "review_score": None},
                                                        {"review_id": None, "order_id": None, "review_score": None}])
    tables = _silver(raw)
    assert quality.check_unique(tables).where("table_name = 'order_reviews'").count() == 0
    assert quality.check_accepted_values(tables).where("table_name = 'order_reviews'").count() == 0
    assert quality.check_relationships(tables).where("table_name = 'order_reviews'").count() == 0
    nulls = {r.column_name: r.failures for r in quality.check_not_null(tables).where("table_name = 'order_reviews'")
             .collect()}
    assert nulls == {"review_id": 2, "order_id": 2, "review_score": 2}


def test_payment_reconciliation_tolerates_one_cent(spark):
    items = frame(spark, ORDER_ITEMS, [{"order_id": o, "order_item_id": 1, "product_id": "p", "seller_id": "s",
                                        "shipping_limit_date": T0, "price": 90.0, "freight_value": 10.0}
                                       for o in ("a", "b", "c")])
    pays = frame(spark, ORDER_PAYMENTS, [{"order_id": "a", "payment_sequential": 1, "payment_value": 100.01},
                                         {"order_id": "b", "payment_sequential": 1, "payment_value": 100.02}])
    got = quality.check_payments_match_items(silver.silver_order_items(items),
                                             silver.silver_order_payments(pays)).collect()
    assert [r.order_id for r in got] == ["b"]


def test_chronology_ties_and_untested_pair_pass(spark):
    orders = frame(spark, ORDERS, [
        {"order_id": "tie", "order_purchase_timestamp": T0, "order_approved_at": T0,
         "order_delivered_carrier_date": T0, "order_delivered_customer_date": T0},
        {"order_id": "untested", "order_purchase_timestamp": "2018-01-01 00:00:00",
         "order_approved_at": "2018-01-05 00:00:00", "order_delivered_customer_date": "2018-01-03 00:00:00"},
        {"order_id": "bad", "order_purchase_timestamp": "2018-01-05 00:00:00",
         "order_approved_at": "2018-01-01 00:00:00", "order_delivered_carrier_date": "2018-01-01 00:00:00"},
    ])
    got = [r.order_id for r in quality.check_order_chronology(silver.silver_orders(orders)).collect()]
    assert got == ["bad"]


def test_primary_key_reports_repeats_and_null_parts(spark):
    raw = _clean_tables(spark)
    raw["order_payments"] = frame(spark, ORDER_PAYMENTS, [
        {"order_id": "o1", "payment_sequential": 1}, {"order_id": "o1", "payment_sequential": 1},
        {"order_id": None, "payment_sequential": 2}, {"order_id": "o2", "payment_sequential": 1}])
    got = {(r.table_name, tuple(r.key_values)): r.rows for r in quality.check_primary_key(raw).collect()}
    assert got == {("order_payments", ("o1", "1")): 2, ("order_payments", (None, "2")): 1}


def test_max_length_counts_code_points(spark):
    raw = _clean_tables(spark)
    # Made-up review text for the test: 255 letters plus an emoji of two code points.
    text = "a" * 255 + "\U0001F44D\U0001F3FD"
    raw["order_reviews"] = frame(spark, ORDER_REVIEWS, [{"review_id": "r1", "review_comment_message": text},
                                                        {"review_id": "r2", "review_comment_message": "a\r\n"}])
    got = [tuple(r) for r in quality.check_max_length(raw).collect()]
    assert got == [("order_reviews", "review_comment_message", 256, 1, 257)]
