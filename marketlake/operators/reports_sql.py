"""Reference SQL (DuckDB dialect) for the business reports and weather summaries.

Written directly from what each report returns, item row by item row, without the
per-order pre-aggregation the Spark plans use, so the two are independent.
"""

from .silver_sql import silver_ctes

_MONTH = "strftime(o.order_purchase_timestamp, '%Y-%m')"
_LATE = "(cast(o.order_delivered_customer_date as date) > cast(o.order_estimated_delivery_date as date))"
_DAYS = ("(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) "
         "/ 86400000000.0")

MONTHLY_REVENUE_SQL = silver_ctes() + f"""
select {_MONTH} as month, count(distinct i.order_id) as orders, count(*) as items,
       cast(sum(i.price) as decimal(20,2)) as revenue, cast(sum(i.freight_value) as decimal(20,2)) as freight
from current_items i join s_orders o on i.order_id = o.order_id
where o.order_purchase_timestamp is not null
group by 1
"""

CATEGORY_REVENUE_BY_MONTH_SQL = silver_ctes() + f"""
select {_MONTH} as month, d.product_category_name_english as category, count(*) as items,
       cast(sum(i.price) as decimal(20,2)) as revenue
from current_items i join s_orders o on i.order_id = o.order_id
left join dim_product d on d.product_id = trim(i.product_id, ' ')
where o.order_purchase_timestamp is not null
group by 1, 2
"""

CATEGORY_SEASONALITY_SQL = silver_ctes() + """
, base as (
  select cast(month(o.order_purchase_timestamp) as int) as month_of_year,
         d.product_category_name_english as category, count(*) as items,
         cast(sum(i.price) as decimal(20,2)) as revenue
  from current_items i join s_orders o on i.order_id = o.order_id
  left join dim_product d on d.product_id = trim(i.product_id, ' ')
  where o.order_purchase_timestamp is not null
  group by 1, 2)
select month_of_year, category, items, revenue,
       cast(revenue as double) / nullif(cast(sum(revenue) over (partition by category) as double), 0)
         as revenue_share
from base
"""

_SELLER_TOTALS = """
, seller_totals as (
  select trim(seller_id, ' ') as seller_id, cast(sum(price) as decimal(20,2)) as revenue,
         count(distinct order_id) as orders, count(*) as items
  from current_items where trim(seller_id, ' ') <> '' group by 1)
"""

TOP_SELLERS_BY_REVENUE_SQL = silver_ctes() + _SELLER_TOTALS + """
select cast(row_number() over (order by revenue desc nulls last, seller_id) as int) as rank,
       seller_id, revenue, orders, items
from seller_totals
order by rank limit 10
"""

SELLER_RANK_BY_STATE_SQL = silver_ctes() + _SELLER_TOTALS + """
select * from (
  select s.seller_state, cast(row_number() over (partition by s.seller_state
         order by t.revenue desc nulls last, t.seller_id) as int) as rank, t.seller_id, t.revenue
  from seller_totals t left join s_sellers s on s.seller_id = t.seller_id
) where rank <= 3
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = silver_ctes() + f"""
select c.customer_state, count(*) as delivered_orders, avg({_DAYS}) as avg_delivery_days,
       count(*) filter (where {_LATE}) as late_orders
from s_orders o left join s_customers c on c.customer_id = o.customer_id
where o.order_purchase_timestamp is not null and o.order_delivered_customer_date is not null
group by 1
"""

LATE_DELIVERIES_SQL = silver_ctes() + """
select o.order_id, o.customer_id, o.order_estimated_delivery_date, o.order_delivered_customer_date,
       cast(date_diff('day', cast(o.order_estimated_delivery_date as date),
                      cast(o.order_delivered_customer_date as date)) as int) as days_late
from s_orders o
where cast(o.order_delivered_customer_date as date) > cast(o.order_estimated_delivery_date as date)
"""

REVIEW_SCORE_BY_CATEGORY_SQL = silver_ctes() + """
, order_categories as (
  select distinct i.order_id, d.product_category_name_english as category
  from current_items i left join dim_product d on d.product_id = trim(i.product_id, ' '))
select oc.category, count(*) as reviews, avg(r.review_score) as avg_score,
       count(*) filter (where r.review_score <= 2) as low_scores
from s_reviews r join order_categories oc on oc.order_id = r.order_id
where r.review_score between 1 and 5
group by 1
"""

PAYMENT_MIX_SQL = silver_ctes() + """
select payment_type, count(*) as payments, count(distinct order_id) as orders,
       cast(sum(payment_value) as decimal(20,2)) as total_value,
       avg(payment_installments) as avg_installments
from (select distinct * from s_payments)
group by 1
"""

_PERSON_ORDERS = """
, person_orders as (
  select o.*, c.customer_unique_id from s_orders o join s_customers c on c.customer_id = o.customer_id
  where c.customer_unique_id is not null)
"""

REPEAT_BUYERS_SQL = silver_ctes() + _PERSON_ORDERS + """
select customer_unique_id, count(*) as orders, min(order_purchase_timestamp) as first_purchase,
       max(order_purchase_timestamp) as last_purchase
from person_orders group by 1 having count(*) >= 2
"""

BUYER_VALUE_SQL = silver_ctes() + _PERSON_ORDERS + """
, per_order as (select order_id, count(*) as items, sum(price + freight_value) as amount
                from current_items group by 1)
select p.customer_unique_id, count(*) as orders, cast(coalesce(sum(x.items), 0) as bigint) as items,
       cast(coalesce(sum(x.amount), 0) as decimal(21,2)) as spend
from person_orders p left join per_order x on x.order_id = p.order_id
group by 1
"""

COHORT_RETENTION_SQL = silver_ctes() + _PERSON_ORDERS + """
, active as (
  select distinct customer_unique_id, date_trunc('month', order_purchase_timestamp) as m
  from person_orders where order_purchase_timestamp is not null)
, cohorts as (select customer_unique_id, min(m) as cohort from active group by 1)
, sizes as (select cohort, count(*) as cohort_size from cohorts group by 1)
select strftime(c.cohort, '%Y-%m') as cohort_month,
       cast(date_diff('month', c.cohort, a.m) as int) as months_since,
       count(*) as buyers, any_value(s.cohort_size) as cohort_size
from active a join cohorts c using (customer_unique_id) join sizes s on s.cohort = c.cohort
group by 1, 2
"""

SELLER_CUSTOMER_STATE_FLOWS_SQL = silver_ctes() + """
select s.seller_state, c.customer_state, count(*) as items, count(distinct i.order_id) as orders
from current_items i
left join s_sellers s on s.seller_id = trim(i.seller_id, ' ')
left join s_orders o on o.order_id = i.order_id
left join s_customers c on c.customer_id = o.customer_id
group by 1, 2
"""

FREIGHT_BY_STATE_LANE_SQL = silver_ctes() + """
select s.seller_state, c.customer_state, count(*) as items,
       cast(sum(i.freight_value) as decimal(20,2)) as freight_total,
       count(*) filter (where p.product_weight_g > 0) as weighed_items,
       cast(sum(p.product_weight_g) filter (where p.product_weight_g > 0) as double) / 1000.0 as weight_kg,
       cast(sum(i.freight_value) filter (where p.product_weight_g > 0) as double)
         / nullif(cast(sum(p.product_weight_g) filter (where p.product_weight_g > 0) as double) / 1000.0, 0)
         as freight_per_kg
from current_items i
left join s_sellers s on s.seller_id = trim(i.seller_id, ' ')
left join s_orders o on o.order_id = i.order_id
left join s_customers c on c.customer_id = o.customer_id
left join s_products p on p.product_id = trim(i.product_id, ' ')
group by 1, 2
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = silver_ctes() + """
select category, price_total, freight_total,
       case when price_total + freight_total <> 0
            then cast(freight_total as double) / cast(price_total + freight_total as double) end as freight_share
from (
  select d.product_category_name_english as category, cast(sum(i.price) as decimal(20,2)) as price_total,
         cast(sum(i.freight_value) as decimal(20,2)) as freight_total
  from current_items i left join dim_product d on d.product_id = trim(i.product_id, ' ')
  group by 1)
"""

SELLER_SCORECARD_SQL = silver_ctes() + f"""
, si as (select trim(seller_id, ' ') as seller_id, order_id, price from current_items
         where trim(seller_id, ' ') <> '')
, so as (select distinct seller_id, order_id from si)
, rv as (select so.seller_id, count(*) as review_count, avg(r.review_score) as avg_review_score
         from so join s_reviews r on r.order_id = so.order_id where r.review_score between 1 and 5 group by 1)
, lt as (select so.seller_id, count(*) filter (where {_LATE}) as late_orders
         from so left join s_orders o on o.order_id = so.order_id group by 1)
, base as (select seller_id, count(*) as items, count(distinct order_id) as orders,
                  cast(sum(price) as decimal(20,2)) as revenue from si group by 1)
select b.seller_id, b.items, b.orders, b.revenue, coalesce(rv.review_count, 0) as review_count,
       rv.avg_review_score, lt.late_orders
from base b left join rv using (seller_id) left join lt using (seller_id)
"""

BUYER_PROFILE_BY_PERSON_SQL = silver_ctes() + """
, latest as (select customer_id, max(order_purchase_timestamp) as latest from s_orders group by 1)
, ranked as (
  select c.*, row_number() over (partition by c.customer_unique_id
             order by l.latest desc nulls last, c.customer_id) as rn,
         count(*) over (partition by c.customer_unique_id) as records
  from s_customers c left join latest l on l.customer_id = c.customer_id
  where c.customer_unique_id is not null)
select customer_unique_id, customer_id, customer_zip_code_prefix, customer_city, customer_state, records
from ranked where rn = 1
"""

ORDER_STATUS_FUNNEL_SQL = silver_ctes() + f"""
select {_MONTH} as month, o.order_status, count(*) as orders from s_orders o group by 1, 2
"""

WEATHER_TYPED_READINGS_SQL = """
with w as (select distinct * from weather_readings)
select measurement_id, station_name, cast(measurement_timestamp as timestamp) as measured_at,
       try_cast(trim(air_temperature) as double) as air_temperature,
       case when try_cast(trim(humidity) as double) = floor(try_cast(trim(humidity) as double))
            then cast(try_cast(trim(humidity) as double) as int) end as humidity,
       try_cast(trim(rain_intensity) as double) as rain_intensity,
       try_cast(trim(total_rain) as double) as total_rain,
       case when try_cast(trim(wind_direction) as double) = floor(try_cast(trim(wind_direction) as double))
            then cast(try_cast(trim(wind_direction) as double) as int) end as wind_direction,
       try_cast(trim(wind_speed) as double) as wind_speed,
       try_cast(trim(barometric_pressure) as double) as barometric_pressure,
       try_cast(trim(battery_life) as double) as battery_life
from w
"""

WEATHER_DAILY_SUMMARY_SQL = f"""
with t as ({WEATHER_TYPED_READINGS_SQL})
select station_name, cast(measured_at as date) as day, count(*) as readings,
       min(air_temperature) as min_temp, max(air_temperature) as max_temp, avg(air_temperature) as avg_temp,
       avg(humidity) as avg_humidity, max(wind_speed) as max_wind,
       count(*) filter (where rain_intensity > 0) as rainy_hours
from t group by 1, 2
"""

WEATHER_READING_GAPS_SQL = f"""
with t as ({WEATHER_TYPED_READINGS_SQL}),
h as (select distinct station_name, date_trunc('hour', measured_at) as hour from t),
s as (select station_name, hour, lead(hour) over (partition by station_name order by hour) as nxt from h)
select station_name, hour + interval 1 hour as gap_start, nxt - interval 1 hour as gap_end,
       cast(date_diff('hour', hour, nxt) - 1 as bigint) as missing_hours
from s where date_diff('hour', hour, nxt) > 1
"""

WEATHER_DELIVERY_IMPACT_SQL = silver_ctes() + f"""
, t as ({WEATHER_TYPED_READINGS_SQL})
, d as (select cast(o.order_delivered_customer_date as date) as day, count(*) as delivered_orders,
               count(*) filter (where {_LATE}) as late_orders
        from s_orders o where o.order_delivered_customer_date is not null group by 1)
, w as (select cast(measured_at as date) as day, count(distinct station_name) as stations,
               count(*) filter (where rain_intensity > 0) as rainy_station_hours
        from t where measured_at is not null group by 1)
select d.day, d.delivered_orders, d.late_orders, cast(d.late_orders as double) / d.delivered_orders as late_share,
       coalesce(w.stations, 0) as stations, coalesce(w.rainy_station_hours, 0) as rainy_station_hours,
       cast(w.rainy_station_hours as double) / nullif(coalesce(w.stations, 0), 0) as rainy_hours_per_station
from d left join w on w.day = d.day
"""

REVIEW_SCORE_BY_LATENESS_SQL = silver_ctes() + """
select cast(date_diff('day', cast(o.order_estimated_delivery_date as date),
                      cast(o.order_delivered_customer_date as date)) as int) as days_late,
       count(*) as reviews, avg(r.review_score) as avg_score,
       count(*) filter (where r.review_score <= 2) as low_scores
from s_reviews r join s_orders o on o.order_id = r.order_id
group by 1
"""

REVIEW_ANSWER_DELAY_SQL = silver_ctes() + """
select review_score, count(*) as reviews, count(review_answer_timestamp) as answered,
       avg((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0) as avg_answer_hours
from s_reviews group by 1
"""

SELLER_DISPATCH_DELAY_SQL = silver_ctes() + """
, so as (
  select trim(i.seller_id, ' ') as seller_id, i.order_id,
         count(*) filter (where o.order_delivered_carrier_date > i.shipping_limit_date) as late_items,
         any_value(o.order_approved_at) as approved, any_value(o.order_delivered_carrier_date) as carrier
  from current_items i join s_orders o on o.order_id = i.order_id
  where trim(i.seller_id, ' ') <> ''
  group by 1, 2)
select seller_id,
       count(*) filter (where carrier is not null and approved is not null) as dispatched_orders,
       avg(case when carrier is not null and approved is not null
                then (epoch_us(carrier) - epoch_us(approved)) / 3600000000.0 end) as avg_dispatch_hours,
       cast(sum(late_items) as bigint) as late_items
from so group by 1
"""

PAYMENT_MISMATCH_BY_MONTH_SQL = silver_ctes() + """
, amount as (select order_id, sum(price + freight_value) as total_amount from s_items group by order_id)
, paid as (select order_id, sum(payment_value) as total_payment from s_payments group by order_id)
select strftime(o.order_purchase_timestamp, '%Y-%m') as month, count(*) as compared_orders,
       count(*) filter (where abs(a.total_amount - p.total_payment) > 0.01) as mismatched_orders,
       cast(count(*) filter (where abs(a.total_amount - p.total_payment) > 0.01) as double) / count(*)
         as mismatch_share
from amount a join paid p on a.order_id = p.order_id join s_orders o on o.order_id = a.order_id
group by 1
"""

PAYMENT_INSTALLMENT_PROFILE_SQL = silver_ctes() + """
, amount as (select order_id, sum(price + freight_value) as total_amount from s_items group by order_id)
, paid as (select order_id, sum(payment_value) as total_payment from s_payments group by order_id)
, verdict as (select a.order_id, abs(a.total_amount - p.total_payment) > 0.01 as mismatched
              from amount a join paid p on a.order_id = p.order_id)
select s.payment_type, s.payment_installments, count(*) as payments, count(distinct s.order_id) as orders,
       cast(sum(s.payment_value) as decimal(20,2)) as total_value,
       count(distinct v.order_id) as compared_orders,
       count(distinct case when v.mismatched then v.order_id end) as mismatched_orders,
       cast(count(distinct case when v.mismatched then v.order_id end) as double)
         / nullif(count(distinct v.order_id), 0) as mismatch_share
from s_payments s left join verdict v on v.order_id = s.order_id
group by 1, 2
"""

_HOURS = "(epoch_us({later}) - epoch_us({earlier})) / 3600000000.0"

DELIVERY_STAGE_TIMES_BY_MONTH_SQL = silver_ctes() + f"""
select strftime(order_purchase_timestamp, '%Y-%m') as month, count(*) as orders,
       avg({_HOURS.format(later='order_approved_at', earlier='order_purchase_timestamp')}) as avg_approval_hours,
       avg({_HOURS.format(later='order_delivered_carrier_date', earlier='order_approved_at')}) as avg_handover_hours,
       avg({_HOURS.format(later='order_delivered_customer_date', earlier='order_delivered_carrier_date')})
         as avg_transit_hours
from s_orders where order_purchase_timestamp is not null
group by 1
"""

UNTRANSLATED_CATEGORIES_SQL = silver_ctes() + """
, per_product as (select trim(product_id, ' ') as product_id, count(*) as items from current_items group by 1)
select p.product_category_name, count(*) as products, cast(coalesce(sum(x.items), 0) as bigint) as items
from s_products p left join per_product x on x.product_id = p.product_id
where p.product_category_name is not null
  and not exists (select 1 from s_categories c where c.product_category_name = p.product_category_name)
group by 1
"""

BUYER_ADDRESS_HISTORY_SQL = silver_ctes() + """
, placed as (
  select c.customer_unique_id as person, o.order_id, o.order_purchase_timestamp as bought_at,
         struct_pack(zip := c.customer_zip_code_prefix, city := c.customer_city, state := c.customer_state) as address
  from s_orders o join s_customers c on o.customer_id = c.customer_id
  where o.order_purchase_timestamp is not null and c.customer_unique_id is not null),
marked as (
  select *, row_number() over w = 1 or address is distinct from lag(address) over w as moved
  from placed window w as (partition by person order by bought_at, order_id)),
runs as (select *, sum(cast(moved as int)) over (partition by person order by bought_at, order_id) as version from marked),
versions as (select person, version, any_value(address) as address, min(bought_at) as valid_from, count(*) as orders from runs group by 1, 2)
select person as customer_unique_id, cast(version as int) as version, address.zip as customer_zip_code_prefix,
       address.city as customer_city, address.state as customer_state, valid_from,
       lead(valid_from) over (partition by person order by version) as valid_to, orders
from versions
"""

BUYER_RFM_SCORES_SQL = silver_ctes() + _PERSON_ORDERS + """
, per_order as (select order_id, sum(price + freight_value) as amount from current_items group by 1),
persons as (
  select p.customer_unique_id, max(p.order_purchase_timestamp) as last_purchase, count(*) as orders,
         cast(coalesce(sum(x.amount), 0) as decimal(21,2)) as spend
  from person_orders p left join per_order x on x.order_id = p.order_id
  group by 1 having max(p.order_purchase_timestamp) is not null)
select customer_unique_id, last_purchase, orders, spend,
       cast(1 + 5 * (rank() over (order by last_purchase) - 1) // count(*) over () as int) as recency_score,
       cast(1 + 5 * (rank() over (order by orders) - 1) // count(*) over () as int) as frequency_score,
       cast(1 + 5 * (rank() over (order by spend) - 1) // count(*) over () as int) as monetary_score
from persons
"""

COMPLAINT_TERMS_SQL = silver_ctes() + r"""
, worded as (
  select review_id, review_score <= 2 as low,
         list_distinct(regexp_extract_all(lower(concat_ws(chr(10), review_comment_title, review_comment_message)), '\p{L}[\p{L}\p{M}]*')) as words
  from s_reviews where review_score between 1 and 5),
sizes as (select count(*) filter (low) as l, count(*) filter (not low) as h from worded where len(words) > 0),
terms as (
  select word, count(*) as reviews, count(*) filter (low) as low_reviews
  from (select low, unnest(words) as word from worded) group by 1)
select word, reviews, low_reviews, ln(((low_reviews + 1) / (l + 2)) / ((reviews - low_reviews + 1) / (h + 2))) as weight
from terms, sizes
"""
