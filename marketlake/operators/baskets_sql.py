"""Reference SQL (DuckDB dialect) for payments over items, baskets and local weather.

Each statement compares rows directly, without the blocks and days that the Spark plans use.
"""

from .silver_sql import silver_ctes

SPLIT_PAYMENTS_OVER_ITEMS_SQL = silver_ctes() + """
, weighed as (
  select order_id, order_item_id, product_id, seller_id,
         greatest(coalesce(cast((price + freight_value) * 100 as hugeint), 0), 0) as given
  from current_items),
weights as (
  select *, case when max(given) over (partition by order_id) > 0 then given else 1 end as weight from weighed),
totals as (
  select order_id, payment_type, cast(coalesce(sum(payment_value), 0) * 100 as hugeint) as cents
  from (select distinct * from s_payments) group by 1, 2),
shares as (
  select w.*, t.payment_type, t.cents, sum(weight) over g as weights,
         abs(t.cents) * weight // cast(sum(weight) over g as hugeint) as share,
         abs(t.cents) * weight % cast(sum(weight) over g as hugeint) as cut_off
  from weights w join totals t on w.order_id = t.order_id
  window g as (partition by w.order_id, t.payment_type))
select order_id, order_item_id, product_id, seller_id, payment_type,
       cast(sign(cents) * 0.01 * (share + case when row_number() over (
              partition by order_id, payment_type order by cut_off desc, order_item_id, product_id, seller_id)
            <= abs(cents) - sum(share) over (partition by order_id, payment_type) then 1 else 0 end)
            as decimal(20,2)) as amount
from shares
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = silver_ctes() + """
, held as (select distinct order_id, trim(product_id, ' ') as product from current_items where trim(product_id, ' ') <> ''),
per_product as (select product, count(*) as orders from held group by 1),
pairs as (
  select a.product as product_a, b.product as product_b, count(*) as orders_together
  from held a join held b on a.order_id = b.order_id and a.product < b.product group by 1, 2)
select product_a, product_b, orders_together, a.orders as orders_a, b.orders as orders_b,
       cast(orders_together as double) * (select count(distinct order_id) from held) / (cast(a.orders as double) * b.orders) as lift
from pairs join per_product a on a.product = product_a join per_product b on b.product = product_b
"""

DELIVERIES_WITH_LOCAL_WEATHER_SQL = silver_ctes() + """
, readings as (
  select distinct measurement_id, station_name, cast(measurement_timestamp as timestamp) as measured_at,
         try_cast(trim(air_temperature, ' ') as double) as air_temperature, try_cast(trim(rain_intensity, ' ') as double) as rain_intensity
  from (select * from weather_readings union all select * from regional_weather_readings)),
distances as (
  select a.zip_area, s.station_name,
         2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(s.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - a.longitude) / 2), 2)))) as distance_km
  from zip_areas a, weather_stations s
  where s.station_name in (select station_name from readings)
    and abs(a.latitude) <= 90 and abs(s.latitude) <= 90 and abs(a.longitude) <= 180 and abs(s.longitude) <= 180),
nearest as (select * from distances qualify row_number() over (partition by zip_area order by distance_km, station_name) = 1),
delivered as (
  select o.order_id, n.station_name, n.distance_km, o.order_delivered_customer_date as delivered_at,
         date_diff('day', cast(o.order_estimated_delivery_date as date), cast(o.order_delivered_customer_date as date)) as days_late
  from s_orders o left join customers c on o.customer_id = c.customer_id
  left join nearest n on c.customer_zip_code_prefix <> '' and n.zip_area = substr(lpad(c.customer_zip_code_prefix, 5, '0'), 1, 3)
  where o.order_delivered_customer_date is not null),
per_time as (select * from readings qualify row_number() over (partition by station_name, measured_at order by measurement_id) = 1)
select d.order_id, d.station_name, d.distance_km, r.measured_at, r.air_temperature, r.rain_intensity, cast(d.days_late as int) as days_late
from delivered d asof left join per_time r on d.station_name = r.station_name and d.delivered_at >= r.measured_at
"""

ORDER_BALANCES_SQL = silver_ctes() + """
, rows as (
  select order_id, price + freight_value as item, null as paid from current_items
  union all select order_id, null, payment_value from (select distinct * from s_payments))
select order_id, cast(coalesce(sum(item), 0) as decimal(21,2)) as items_total, cast(coalesce(sum(paid), 0) as decimal(20,2)) as paid_total,
       cast(coalesce(sum(paid), 0) - coalesce(sum(item), 0) as decimal(22,2)) as balance
from rows group by 1
"""
