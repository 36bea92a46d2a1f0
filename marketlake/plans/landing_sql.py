"""Reference SQL (DuckDB dialect) for the landing, load-metric and warehouse jobs.

Landings copy their source unchanged, so each states its raw table; the jobs that
report row counts state the counts of the models they store.
"""

import re

from ..operators import gold_sql, silver_sql
from ..operators.checked import BUILD_ORDER, parent_links
from ..operators.quality_sql import CHRONOLOGY
from ..schemas import ACCEPTED_VALUES, NOT_NULL

LAND_CUSTOMERS_SQL = "select * from customers"
LAND_SELLERS_SQL = "select * from sellers"
LAND_PRODUCTS_SQL = "select * from products"
LAND_CATEGORIES_SQL = "select * from category_names"
LAND_ORDERS_SQL = "select * from market_orders"
LAND_ORDER_ITEMS_SQL = "select * from order_items"
LAND_ORDER_PAYMENTS_SQL = "select * from order_payments"
LAND_ORDER_REVIEWS_SQL = "select * from order_reviews"

LAND_WEATHER_SQL = """
select * from weather_readings
where station_name = 'North Pier Weather Station 000'
  and cast(measurement_timestamp as timestamp)
      between TIMESTAMP '2016-09-03 07:00:00' and TIMESTAMP '2018-11-13 12:00:00'
"""

_BRONZE = [
    ("bronze_customers", "customers"),
    ("bronze_sellers", "sellers"),
    ("bronze_products", "products"),
    ("bronze_categories", "category_names"),
    ("bronze_orders", "market_orders"),
    ("bronze_order_items", "order_items"),
    ("bronze_order_payments", "order_payments"),
    ("bronze_order_reviews", "order_reviews"),
]

SINK_LOAD_METRICS_SQL = " union all ".join(
    f"select '{table}' as table_name, count(*) as rows from {source}" for table, source in _BRONZE
)

_MODELS = [
    ("silver", "silver_customers", silver_sql.SILVER_CUSTOMERS_SQL),
    ("silver", "silver_sellers", silver_sql.SILVER_SELLERS_SQL),
    ("silver", "silver_products", silver_sql.SILVER_PRODUCTS_SQL),
    ("silver", "silver_categories", silver_sql.SILVER_CATEGORIES_SQL),
    ("silver", "silver_orders", silver_sql.SILVER_ORDERS_SQL),
    ("silver", "silver_order_items", silver_sql.SILVER_ORDER_ITEMS_SQL),
    ("silver", "silver_order_payments", silver_sql.SILVER_ORDER_PAYMENTS_SQL),
    ("silver", "silver_order_reviews", silver_sql.SILVER_ORDER_REVIEWS_SQL),
    ("gold", "dim_customer", gold_sql.DIM_CUSTOMER_SQL),
    ("gold", "dim_seller", gold_sql.DIM_SELLER_SQL),
    ("gold", "dim_product", gold_sql.DIM_PRODUCT_SQL),
    ("gold", "dim_payment", gold_sql.DIM_PAYMENT_SQL),
    ("gold", "dim_time", gold_sql.DIM_TIME_SQL),
    ("gold", "fact_orders", gold_sql.FACT_ORDERS_SQL),
]

BUILD_WAREHOUSE_SQL = " union all ".join(
    f"select '{layer}' as layer, '{table}' as table_name, (select count(*) from ({sql})) as rows"
    for layer, table, sql in _MODELS
)

FULL_REFRESH_SQL = " union all ".join(
    [f"select 'bronze' as layer, '{table}' as table_name, (select count(*) from {source}) as rows"
     for table, source in _BRONZE]
    + [f"select 'bronze' as layer, 'bronze_weather' as table_name, (select count(*) from ({LAND_WEATHER_SQL})) as rows",
       BUILD_WAREHOUSE_SQL]
)

SINK_COLUMN_SUBSET_SQL = "select payment_value, order_id, payment_type from order_payments"

SINK_PARQUET_BY_KEY_SQL = gold_sql.DIM_PRODUCT_SQL


def _kept(name: str) -> str:
    """The silver rows of one table that break no row check and whose parents are kept."""
    rules = [f"{c} is not null" for t, c in NOT_NULL if t == name]
    rules += [f"coalesce({c} in ({', '.join(map(repr, values))}), true)" for t, c, values in ACCEPTED_VALUES if t == name]
    rules += [f"({c} is null or {c} in (select {key} from k_{parent} where {key} is not null))" for c, parent, key in parent_links(name)]
    rules += ["coalesce(price >= 0, true)"] * (name == "order_items") + [f"not coalesce(({CHRONOLOGY}), false)"] * (name == "orders")
    return f"k_{name} as (select * from s_{name.removeprefix('order_')} where {' and '.join(rules)})"


_KEPT_NAMES = {"items": "order_items", "payments": "order_payments", "reviews": "order_reviews"}


def _over_kept(statement: str) -> str:
    """A gold model's statement over the kept rows instead of the silver ones."""
    own = statement.removeprefix(silver_sql.silver_ctes())
    own = re.sub(r"\bs_(\w+)", lambda m: f"k_{_KEPT_NAMES.get(m[1], m[1])}", own).strip()
    return f"with {own[1:]}" if own.startswith(",") else own


BUILD_CHECKED_WAREHOUSE_SQL = silver_sql.silver_ctes() + ", " + ", ".join(_kept(name) for name in BUILD_ORDER) + " " + " union all ".join(
    [f"select 'silver' as layer, 'silver_{name}' as table_name, (select count(*) from k_{name}) as rows, "
     f"(select count(*) from s_{name.removeprefix('order_')}) - (select count(*) from k_{name}) as set_aside" for name in BUILD_ORDER]
    + [f"select 'gold', '{table}', (select count(*) from ({_over_kept(sql)})), 0" for layer, table, sql in _MODELS if layer == "gold"]
)
