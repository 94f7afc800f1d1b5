with orders_o as (select *, row_number() over () as rn from cafe_orders),
co as (select created_at, establishment_id, id, payment_method, total_amount, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from orders_o) where k = 1),
co_p as (select *, (case when regexp_matches(trim(created_at), '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') then cast(try_cast(trim(created_at) as timestamptz) at time zone 'UTC' as timestamp) else try_cast(trim(created_at) as timestamp) end) as ts from co),
co_t as (select ts as created_at, establishment_id, id, trim(payment_method, ' ') as payment_method, total_amount,
    strftime(ts, '%Y-%m-%d') as order_date, cast(hour(ts) as int) as order_hour, strftime(ts, '%A') as day_of_week,
    strftime(ts, '%B') as month_name, (case when hour(ts) between 6 and 11 then 'Manhã' when hour(ts) between 12 and 14 then 'Almoço' when hour(ts) between 15 and 18 then 'Tarde' when hour(ts) between 19 and 23 then 'Noite' else 'Fora do horário' end) as day_period from co_p) select establishment_id, min(created_at) as first_order_at, max(created_at) as last_order_at,
  count(distinct order_date) as active_days, count(*) as orders from co_t where created_at is not null and establishment_id is not null group by all
