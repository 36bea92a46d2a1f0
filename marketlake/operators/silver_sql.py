"""Reference SQL (DuckDB dialect) for the silver models and current items.

Each constant states what a model returns over the raw tables, registered as views
under their extract names; tests run it in DuckDB and compare with the Spark model.
DuckDB's `trim` also strips no-break spaces, so trimming names the space explicitly;
money goes through the double's shortest text form so rounding matches Spark's cast.
"""

SILVER_CUSTOMERS_SQL = """
select customer_id, customer_unique_id,
       coalesce(customer_zip_code_prefix, '00000') as customer_zip_code_prefix,
       upper(trim(customer_city, ' ')) as customer_city,
       upper(trim(customer_state, ' ')) as customer_state
from customers
"""

SILVER_SELLERS_SQL = """
select seller_id,
       coalesce(seller_zip_code_prefix, '00000') as seller_zip_code_prefix,
       upper(trim(seller_city, ' ')) as seller_city,
       upper(trim(seller_state, ' ')) as seller_state
from sellers
"""

SILVER_PRODUCTS_SQL = """
select product_id, product_category_name,
       coalesce(product_name_lenght, 0) as product_name_length,
       coalesce(product_description_lenght, 0) as product_description_length,
       coalesce(product_photos_qty, 0) as product_photos_qty,
       coalesce(product_weight_g, 0) as product_weight_g,
       coalesce(product_length_cm, 0) as product_length_cm,
       coalesce(product_height_cm, 0) as product_height_cm,
       coalesce(product_width_cm, 0) as product_width_cm
from products
"""

SILVER_CATEGORIES_SQL = """
select product_category_name, product_category_name_english from category_names
"""

SILVER_ORDERS_SQL = """
select order_id, customer_id, order_status,
       cast(nullif(order_purchase_timestamp, '') as timestamp) as order_purchase_timestamp,
       cast(nullif(order_approved_at, '') as timestamp) as order_approved_at,
       cast(nullif(order_delivered_carrier_date, '') as timestamp) as order_delivered_carrier_date,
       cast(nullif(order_delivered_customer_date, '') as timestamp) as order_delivered_customer_date,
       cast(nullif(order_estimated_delivery_date, '') as timestamp) as order_estimated_delivery_date
from market_orders
"""

SILVER_ORDER_ITEMS_SQL = """
select order_id, order_item_id, product_id, seller_id,
       cast(shipping_limit_date as timestamp) as shipping_limit_date,
       cast(cast(price as varchar) as decimal(10,2)) as price,
       cast(cast(freight_value as varchar) as decimal(10,2)) as freight_value
from order_items
"""

SILVER_ORDER_PAYMENTS_SQL = """
select order_id, payment_sequential, payment_type, payment_installments,
       cast(cast(payment_value as varchar) as decimal(10,2)) as payment_value
from order_payments
"""

SILVER_ORDER_REVIEWS_SQL = """
select review_id, order_id, review_score, review_comment_title, review_comment_message,
       cast(review_creation_date as timestamp) as review_creation_date,
       cast(review_answer_timestamp as timestamp) as review_answer_timestamp
from order_reviews
"""

LATEST_ITEM_VERSIONS_SQL = """
select order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       created_at, updated_at
from (
  select *, row_number() over (
      partition by order_id, order_item_id, product_id, seller_id order by updated_at desc) as rn
  from (select distinct * from order_items)
) where rn = 1
"""

# Current items with silver typing, used by the reports.
_CURRENT_ITEMS_SQL = f"""
select order_id, order_item_id, product_id, seller_id,
       cast(shipping_limit_date as timestamp) as shipping_limit_date,
       cast(cast(price as varchar) as decimal(10,2)) as price,
       cast(cast(freight_value as varchar) as decimal(10,2)) as freight_value
from ({LATEST_ITEM_VERSIONS_SQL})
"""


def silver_ctes() -> str:
    """`with` clause naming every silver table and current items (`current_items`)."""
    return (
        "with "
        f"s_customers as ({SILVER_CUSTOMERS_SQL}), "
        f"s_sellers as ({SILVER_SELLERS_SQL}), "
        f"s_products as ({SILVER_PRODUCTS_SQL}), "
        f"s_categories as ({SILVER_CATEGORIES_SQL}), "
        f"s_orders as ({SILVER_ORDERS_SQL}), "
        f"s_items as ({SILVER_ORDER_ITEMS_SQL}), "
        f"s_payments as ({SILVER_ORDER_PAYMENTS_SQL}), "
        f"s_reviews as ({SILVER_ORDER_REVIEWS_SQL}), "
        f"current_items as ({_CURRENT_ITEMS_SQL}), "
        "dim_product as (select p.product_id, p.product_category_name, c.product_category_name_english "
        "from s_products p left join s_categories c on p.product_category_name = c.product_category_name) "
    )
