"""Approximate reports against exact brute-force answers computed in DuckDB."""

from __future__ import annotations

import bisect
import os

import pytest

from marketlake.operators.silver_sql import silver_ctes
from marketlake.plans import reports

from .conftest import duck

PERSON_ORDERS = silver_ctes() + """
, po as (select o.*, c.customer_unique_id from s_orders o join s_customers c on c.customer_id = o.customer_id
         where c.customer_unique_id is not null and o.order_purchase_timestamp is not null)
"""


def _dir(folder):
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{folder}"


def _rank_ok(sorted_values, value, q, tolerance=0.01):
    """Some position of `value` in the sorted list lies within tolerance*n of q*n."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value - 1e-9)
    hi = bisect.bisect_right(sorted_values, value + 1e-9)
    target = q * n
    return hi > lo and (lo - tolerance * n - 1 <= target <= hi + tolerance * n)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_buyers_within_five_percent(spark, folder):
    got = {r.month: (r.orders, r.buyers) for r in reports.distinct_buyers_by_month_approx(spark, _dir(folder))
           .collect()}
    exact = duck(_dir(folder)).execute(PERSON_ORDERS + """
        select strftime(order_purchase_timestamp, '%Y-%m'), count(*), count(distinct customer_unique_id)
        from po group by 1""").fetchall()
    assert set(got) == {m for m, _o, _b in exact}
    for month, orders, buyers in exact:
        assert got[month][0] == orders
        if buyers < 100:
            assert got[month][1] == buyers
        else:
            assert abs(got[month][1] - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_value_quantiles_have_valid_ranks(spark, folder):
    got = reports.order_value_quantiles_approx(spark, _dir(folder)).collect()
    rows = duck(_dir(folder)).execute(silver_ctes() + """
        , v as (select order_id, cast(sum(price + freight_value) as double) as value from current_items group by 1)
        select c.customer_state, v.value from v join s_orders o on o.order_id = v.order_id
        left join s_customers c on c.customer_id = o.customer_id""").fetchall()
    by_state: dict = {}
    for state, value in rows:
        by_state.setdefault(state, []).append(value)
    assert {r.customer_state for r in got} == set(by_state)
    for r in got:
        values = sorted(v for v in by_state[r.customer_state] if v is not None)
        assert r.orders == len(by_state[r.customer_state])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if values:
                assert _rank_ok(values, v, q), (r.customer_state, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_day_quantiles_have_valid_ranks(spark, folder):
    got = reports.delivery_days_quantiles_approx(spark, _dir(folder)).collect()
    rows = duck(_dir(folder)).execute(silver_ctes() + """
        select strftime(order_purchase_timestamp, '%Y-%m'),
               (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0
        from s_orders where order_purchase_timestamp is not null and order_delivered_customer_date is not null
        """).fetchall()
    by_month: dict = {}
    for month, days in rows:
        by_month.setdefault(month, []).append(days)
    assert {r.month for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r.month])
        assert r.delivered_orders == len(values)
        assert _rank_ok(values, r.p50_days, 0.5) and _rank_ok(values, r.p90_days, 0.9)
