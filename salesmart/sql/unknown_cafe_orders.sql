with orders_o as (select *, row_number() over () as rn from cafe_orders),
co as (select created_at, establishment_id, id, payment_method, total_amount, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from orders_o) where k = 1) select establishment_id, count(*) as order_count, cast(round(sum(cast(total_amount as decimal(28,10))), 2) as double) as amount_sum from co
where establishment_id is not null and establishment_id not in (select (case when regexp_matches(id, '^[0-9]+$') then try_cast(id as bigint) end) from cafes where (case when regexp_matches(id, '^[0-9]+$') then try_cast(id as bigint) end) is not null) group by all
