"""Reference SQL (DuckDB dialect) for figures as of past days and for payment mismatches.

The statements look at every day or month end directly, instead of adding up changes.
"""

from .silver_sql import silver_ctes

DAILY_ORDER_BACKLOG_SQL = silver_ctes() + """
, placed as (
  select cast(order_purchase_timestamp as date) as bought, cast(order_approved_at as date) as approved,
         cast(order_delivered_carrier_date as date) as handed, cast(order_delivered_customer_date as date) as delivered,
         cast(order_estimated_delivery_date as date) as estimated
  from s_orders where order_purchase_timestamp is not null and coalesce(order_status not in ('canceled', 'unavailable'), true)),
days as (
  select cast(unnest(generate_series(min(bought), max(bought), interval 1 day)) as date) as day from placed),
stages as (
  select day, estimated,
         case when delivered <= day then 'done' when handed <= day then 'transit' when approved <= day then 'handover' else 'approval' end as stage
  from days join placed on bought <= day)
select day, count(*) filter (stage = 'approval') as awaiting_approval, count(*) filter (stage = 'handover') as awaiting_handover,
       count(*) filter (stage = 'transit') as in_transit, count(*) filter (stage <> 'done' and estimated <= day) as overdue
from stages group by day
"""

REVENUE_RESTATEMENTS_SQL = silver_ctes() + """
, versions as (
  select distinct i.order_id, order_item_id, product_id, seller_id, updated_at, cast(cast(price as varchar) as decimal(10,2)) as price,
         date_trunc('month', order_purchase_timestamp) as month
  from order_items i join s_orders o on i.order_id = o.order_id where order_purchase_timestamp is not null),
ends as (
  select month, unnest(generate_series(month, (select date_trunc('month', max(updated_at)) from order_items), interval 1 month)) as known
  from (select distinct month from versions)),
latest as (
  select e.month, e.known, v.price
  from ends e join versions v on v.month = e.month and (v.updated_at is null or v.updated_at < e.known + interval 1 month)
  qualify row_number() over (
    partition by e.month, e.known, order_id, order_item_id, product_id, seller_id order by updated_at desc nulls last) = 1)
select strftime(e.month, '%Y-%m') as month, strftime(e.known, '%Y-%m') as reported_month,
       coalesce(l.items, 0) as items, cast(coalesce(l.revenue, 0) as decimal(20,2)) as revenue
from ends e left join (select month, known, count(*) as items, sum(price) as revenue from latest group by 1, 2) l
  on e.month = l.month and e.known = l.known
"""

EXPLAIN_PAYMENT_MISMATCHES_SQL = silver_ctes() + """
, flagged as (
  select i.order_id
  from (select order_id, sum(price + freight_value) as cost from s_items group by 1) i
  join (select order_id, sum(payment_value) as paid from s_payments group by 1) p on i.order_id = p.order_id
  where abs(cost - paid) > 0.01),
once as (
  select *, cast(cast(price as varchar) as decimal(10,2)) + cast(cast(freight_value as varchar) as decimal(10,2)) as amount
  from (select distinct * from order_items)),
newest as (select * from once qualify row_number() over (
  partition by order_id, order_item_id, product_id, seller_id order by updated_at desc nulls last) = 1),
oldest as (select * from once qualify row_number() over (
  partition by order_id, order_item_id, product_id, seller_id order by updated_at nulls first) = 1),
totals as (
  select f.order_id,
         (select sum(amount) from once x where x.order_id = f.order_id) as items_once,
         (select sum(amount) from newest x where x.order_id = f.order_id) as newest_items,
         (select sum(amount) from oldest x where x.order_id = f.order_id) as oldest_items,
         (select sum(cast(cast(payment_value as varchar) as decimal(10,2))) from (select distinct * from order_payments) x
          where x.order_id = f.order_id) as paid,
         exists (select 1 from order_payments x where x.order_id = f.order_id and payment_installments > 1) as in_parts
  from flagged f)
select order_id,
       case when abs(items_once - paid) <= 0.01 then 'copies'
            when abs(newest_items - paid) <= 0.01 or abs(oldest_items - paid) <= 0.01 then 'corrections'
            when paid > newest_items and in_parts then 'interest' else 'unexplained' end as cause,
       cast(paid - newest_items as decimal(22,2)) as difference
from totals
"""
