"""Reference SQL (DuckDB dialect) for the gold dimensions and the order fact."""

from .silver_sql import silver_ctes

DIM_CUSTOMER_SQL = silver_ctes() + "select * from s_customers"

DIM_SELLER_SQL = silver_ctes() + "select * from s_sellers"

DIM_PRODUCT_SQL = silver_ctes() + """
select p.product_id, p.product_category_name, c.product_category_name_english,
       p.product_name_length, p.product_description_length, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm
from s_products p left join s_categories c on p.product_category_name = c.product_category_name
"""

DIM_PAYMENT_SQL = silver_ctes() + "select distinct payment_type from s_payments"

DIM_TIME_SQL = silver_ctes() + """
, instants as (
  select order_purchase_timestamp as ts from s_orders
  union select order_approved_at from s_orders
  union select order_delivered_carrier_date from s_orders
  union select order_delivered_customer_date from s_orders
  union select order_estimated_delivery_date from s_orders
)
select ts as "timestamp",
       cast(year(ts) as int) as year, cast(month(ts) as int) as month, cast(day(ts) as int) as day,
       cast(hour(ts) as int) as hour, cast(minute(ts) as int) as minute,
       cast(cast(microsecond(ts) as decimal(18,6)) / 1000000 as decimal(8,6)) as second,
       rpad(strftime(ts, '%A'), 9, ' ') as day_of_week,
       rpad(strftime(ts, '%B'), 9, ' ') as month_name
from instants where ts is not null
"""

FACT_ORDERS_SQL = silver_ctes() + """
select o.order_id, o.customer_id, trim(i.seller_id, ' ') as seller_id, trim(i.product_id, ' ') as product_id,
       o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.price, nullif(i.freight_value, 0) as freight_value,
       p.payment_type, p.payment_value, r.review_score, r.review_comment_title, r.review_comment_message
from s_orders o
join s_items i on o.order_id = i.order_id
left join s_payments p on o.order_id = p.order_id
left join s_reviews r on o.order_id = r.order_id
where o.order_purchase_timestamp is not null and o.order_approved_at is not null
  and o.order_estimated_delivery_date is not null
  and trim(i.product_id, ' ') <> '' and trim(i.seller_id, ' ') <> ''
"""
