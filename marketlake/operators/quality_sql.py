"""Reference SQL (DuckDB dialect) for the data-quality checks and the graded suite.

The statements are spelled out from the same declarations the checks use (columns,
accepted lists, relationships, limits), one `select` per declared instance.
"""

from ..schemas import ACCEPTED_VALUES, MAX_LENGTHS, NOT_NULL, RELATIONSHIPS, SOURCES, UNIQUE
from .silver_sql import silver_ctes

# Silver table names used by the checks and the CTE that holds each.
_SILVER = {
    "customers": "s_customers",
    "sellers": "s_sellers",
    "products": "s_products",
    "categories": "s_categories",
    "orders": "s_orders",
    "order_items": "s_items",
    "order_payments": "s_payments",
    "order_reviews": "s_reviews",
}


def _lit(v) -> str:
    return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"


_NOT_NULL_BODY = " union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {c} is null) as failures "
    f"from {_SILVER[t]}"
    for t, c in NOT_NULL
)
CHECK_NOT_NULL_SQL = silver_ctes() + _NOT_NULL_BODY

_UNIQUE_BODY = " union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as value, count(*) as occurrences "
    f"from {_SILVER[t]} where {c} is not null group by {c} having count(*) > 1"
    for t, c in UNIQUE
)
CHECK_UNIQUE_SQL = silver_ctes() + _UNIQUE_BODY

_ACCEPTED_BODY = " union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as value, count(*) as rows "
    f"from {_SILVER[t]} where {c} is not null and {c} not in ({', '.join(_lit(v) for v in values)}) "
    f"group by {c}"
    for t, c, values in ACCEPTED_VALUES
)
CHECK_ACCEPTED_VALUES_SQL = silver_ctes() + _ACCEPTED_BODY

_RELATIONSHIPS_BODY = " union all ".join(
    f"select '{child}' as table_name, '{c}' as column_name, cast(x.{c} as varchar) as value, count(*) as rows "
    f"from {_SILVER[child]} x where x.{c} is not null and not exists "
    f"(select 1 from {_SILVER[parent]} y where y.{pc} = x.{c}) group by x.{c}"
    for child, c, parent, pc, _sev in RELATIONSHIPS
)
CHECK_RELATIONSHIPS_SQL = silver_ctes() + _RELATIONSHIPS_BODY

CHECK_PRICE_NON_NEGATIVE_SQL = silver_ctes() + "select * from s_items where price < 0"

_TOTALS = """
, amount as (select order_id, sum(price + freight_value) as total_amount from s_items group by order_id)
, paid as (select order_id, sum(payment_value) as total_payment from s_payments group by order_id)
"""
CHECK_PAYMENTS_MATCH_ITEMS_SQL = silver_ctes() + _TOTALS + """
select a.order_id, cast(a.total_amount as decimal(21,2)) as total_amount,
       cast(p.total_payment as decimal(20,2)) as total_payment
from amount a join paid p on a.order_id = p.order_id
where abs(a.total_amount - p.total_payment) > 0.01
"""

CHRONOLOGY = """
   (order_delivered_customer_date < order_purchase_timestamp)
or (order_delivered_carrier_date < order_purchase_timestamp)
or (order_approved_at < order_purchase_timestamp)
or (order_delivered_carrier_date < order_approved_at)
or (order_delivered_customer_date < order_delivered_carrier_date)
"""
CHECK_ORDER_CHRONOLOGY_SQL = silver_ctes() + f"select * from s_orders where {CHRONOLOGY}"


def _pk(name: str) -> str:
    src = SOURCES[name]
    keys = ", ".join(src.key)
    parts = ", ".join(f"cast({k} as varchar)" for k in src.key)
    nulls = " or ".join(f"{k} is null" for k in src.key)
    return (
        f"select '{src.file}' as table_name, [{parts}] as key_values, count(*) as rows "
        f"from {src.file} group by {keys} having count(*) > 1 or {nulls}"
    )


CHECK_PRIMARY_KEY_SQL = " union all ".join(_pk(n) for n in SOURCES)


def _len(name: str, column: str, limit: int) -> str:
    file = SOURCES[name].file
    return (
        f"select '{file}' as table_name, '{column}' as column_name, {limit} as max_chars, "
        f"count(*) filter (where length({column}) > {limit}) as failures, "
        f"cast(max(length({column})) as int) as longest from {file}"
    )


CHECK_MAX_LENGTH_SQL = "select * from (" + " union all ".join(
    _len(n, c, lim) for n, cols in MAX_LENGTHS.items() for c, lim in cols.items()
) + ") where failures > 0"


def _count(check: str, table: str, column: str, body: str) -> str:
    return f"select '{check}' as \"check\", '{table}' as table_name, '{column}' as column_name, ({body}) as failures"


def _suite() -> str:
    parts = [
        _count("not_null", t, c, f"select count(*) filter (where {c} is null) from {_SILVER[t]}")
        for t, c in NOT_NULL
    ]
    parts += [
        _count("unique", t, c,
               f"select count(*) from (select {c} from {_SILVER[t]} where {c} is not null "
               f"group by {c} having count(*) > 1)")
        for t, c in UNIQUE
    ]
    parts += [
        _count("accepted_values", t, c,
               f"select count(distinct {c}) from {_SILVER[t]} where {c} is not null and {c} not in "
               f"({', '.join(_lit(v) for v in values)})")
        for t, c, values in ACCEPTED_VALUES
    ]
    parts += [
        _count("relationships", child, c,
               f"select count(*) from {_SILVER[child]} x where x.{c} is not null and not exists "
               f"(select 1 from {_SILVER[parent]} y where y.{pc} = x.{c})")
        for child, c, parent, pc, _sev in RELATIONSHIPS
    ]
    parts += [
        _count("price_non_negative", "order_items", "", "select count(*) from s_items where price < 0"),
        _count("payments_match_items", "order_items", "",
               "select count(*) from amount a join paid p on a.order_id = p.order_id "
               "where abs(a.total_amount - p.total_payment) > 0.01"),
        _count("order_chronology", "orders", "", f"select count(*) from s_orders where {CHRONOLOGY}"),
    ]
    warn = [(child, c) for child, c, _p, _pc, sev in RELATIONSHIPS if sev == "warn"]
    severity = " or ".join(
        f"(\"check\" = 'relationships' and table_name = '{t}' and column_name = '{c}')" for t, c in warn
    )
    return (
        silver_ctes() + _TOTALS + ", counted as (" + " union all ".join(parts) + ") "
        f"select \"check\", table_name, column_name, case when {severity} then 'warn' else 'error' end as severity, "
        "failures, case when failures = 0 then 'pass' when " + severity + " then 'warn' else 'fail' end as status "
        "from counted"
    )


QUALITY_SUITE_SQL = _suite()
