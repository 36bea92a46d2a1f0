"""Reference SQL (DuckDB dialect) for the building-block operations."""

from ..operators.gold_sql import DIM_PAYMENT_SQL, DIM_PRODUCT_SQL, FACT_ORDERS_SQL
from ..operators.quality_sql import CHECK_ORDER_CHRONOLOGY_SQL, CHECK_PRICE_NON_NEGATIVE_SQL
from ..operators.silver_sql import silver_ctes
from ..schemas import SOURCES
from .landing_sql import LAND_WEATHER_SQL

PROJECT_RENAME_SQL = """
select product_id, product_name_lenght as product_name_length,
       product_description_lenght as product_description_length, product_photos_qty, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm
from products
"""

FILTER_NOT_NULL_SQL = silver_ctes() + """
select * from s_orders
where order_purchase_timestamp is not null and order_approved_at is not null
  and order_estimated_delivery_date is not null
"""

FILTER_NON_BLANK_SQL = silver_ctes() + """
select order_id, trim(seller_id, ' ') as seller_id, trim(product_id, ' ') as product_id, price,
       nullif(freight_value, 0) as freight_value
from s_items where trim(product_id, ' ') <> '' and trim(seller_id, ' ') <> ''
"""

FILTER_EQUALS_BETWEEN_SQL = LAND_WEATHER_SQL
FILTER_THRESHOLD_SQL = CHECK_PRICE_NON_NEGATIVE_SQL
FILTER_ANY_OF_SQL = CHECK_ORDER_CHRONOLOGY_SQL
JOIN_LEFT_LOOKUP_SQL = DIM_PRODUCT_SQL
JOIN_LEFT_FANOUT_SQL = FACT_ORDERS_SQL

_TOTALS = """
, amount as (select order_id, sum(price + freight_value) as total_amount from s_items group by order_id)
, paid as (select order_id, sum(payment_value) as total_payment from s_payments group by order_id)
"""

JOIN_INNER_AGGREGATES_SQL = silver_ctes() + _TOTALS + """
select a.order_id, cast(a.total_amount as decimal(21,2)) as total_amount,
       cast(p.total_payment as decimal(20,2)) as total_payment
from amount a join paid p on a.order_id = p.order_id
"""

AGG_GROUP_SUM_SQL = silver_ctes() + """
select order_id, cast(sum(price + freight_value) as decimal(21,2)) as total_amount from s_items group by 1
"""

AGG_DISTINCT_SQL = DIM_PAYMENT_SQL

AGG_COUNT_SQL = " union all ".join(
    f"select '{s.file}' as table_name, count(*) as rows from {s.file}" for s in SOURCES.values()
)

LIMIT_ROWS_SQL = f"""
select * from ({LAND_WEATHER_SQL})
order by cast(measurement_timestamp as timestamp), measurement_id limit 1000000
"""

UNION_DISTINCT_SQL = silver_ctes() + """
select * from (
  select order_purchase_timestamp as "timestamp" from s_orders
  union select order_approved_at from s_orders
  union select order_delivered_carrier_date from s_orders
  union select order_delivered_customer_date from s_orders
  union select order_estimated_delivery_date from s_orders
) where "timestamp" is not null
"""

FN_COALESCE_SQL = """
select customer_id, coalesce(customer_zip_code_prefix, '00000') as customer_zip_code_prefix from customers
"""

FN_NULLIF_SQL = silver_ctes() + """
select order_id, order_item_id, nullif(freight_value, 0) as freight_value from s_items
"""

FN_TRIM_SQL = """
select order_id, order_item_id, trim(product_id, ' ') as product_id, trim(seller_id, ' ') as seller_id
from order_items
"""

FN_UPPER_SQL = """
select customer_id, upper(trim(customer_city, ' ')) as customer_city, upper(trim(customer_state, ' ')) as customer_state
from customers
"""

FN_CAST_TIMESTAMP_SQL = """
select review_id, cast(review_creation_date as timestamp) as review_creation_date,
       cast(review_answer_timestamp as timestamp) as review_answer_timestamp
from order_reviews
"""

FN_CAST_DECIMAL_SQL = """
select order_id, payment_sequential, cast(cast(payment_value as varchar) as decimal(10,2)) as payment_value
from order_payments
"""

_INSTANTS = f"({UNION_DISTINCT_SQL})"

FN_DATE_PARTS_SQL = f"""
select "timestamp", cast(year("timestamp") as int) as year, cast(month("timestamp") as int) as month,
       cast(day("timestamp") as int) as day
from {_INSTANTS}
"""

FN_TIME_PARTS_SQL = f"""
select "timestamp", cast(hour("timestamp") as int) as hour, cast(minute("timestamp") as int) as minute,
       cast(cast(microsecond("timestamp") as decimal(18,6)) / 1000000 as decimal(8,6)) as second
from {_INSTANTS}
"""

FN_DAY_NAME_SQL = f"""select "timestamp", rpad(strftime("timestamp", '%A'), 9, ' ') as day_of_week from {_INSTANTS}"""

FN_MONTH_NAME_SQL = f"""select "timestamp", rpad(strftime("timestamp", '%B'), 9, ' ') as month_name from {_INSTANTS}"""

FN_DECIMAL_MATH_SQL = silver_ctes() + _TOTALS + """
select a.order_id, cast(abs(a.total_amount - p.total_payment) as decimal(22,2)) as difference
from amount a join paid p on a.order_id = p.order_id
"""
