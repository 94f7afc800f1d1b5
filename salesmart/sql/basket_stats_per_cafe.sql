with orders_o as (select *, row_number() over () as rn from cafe_orders),
co as (select created_at, establishment_id, id, payment_method, total_amount, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from orders_o) where k = 1), lines_o as (select *, row_number() over () as rn from cafe_order_lines),
cl as (select id, menu_item_id, order_id, quantity, unit_price, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from lines_o) where k = 1),
clt as (select *, cast(round(cast(cast(quantity * unit_price as varchar) as decimal(38,20)), 2) as double) as total_price from cl), ls as (select order_id, count(*) as nl, sum(quantity) as q from cl group by all)
select establishment_id, count(*) as orders, count(nl) as orders_with_lines, sum(nl) / count(nl) as avg_lines,
  coalesce(sum(q), 0) / count(nl) as avg_items, avg(total_amount) as avg_order_value
from co left join ls on co.id = ls.order_id where establishment_id is not null group by all
