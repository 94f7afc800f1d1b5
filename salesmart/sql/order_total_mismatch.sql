with orders_o as (select *, row_number() over () as rn from cafe_orders),
co as (select created_at, establishment_id, id, payment_method, total_amount, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from orders_o) where k = 1), lines_o as (select *, row_number() over () as rn from cafe_order_lines),
cl as (select id, menu_item_id, order_id, quantity, unit_price, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from lines_o) where k = 1),
clt as (select *, cast(round(cast(cast(quantity * unit_price as varchar) as decimal(38,20)), 2) as double) as total_price from cl), s as (select order_id, count(*) as n, round(sum(cast(total_price as decimal(28,10))), 2) as ls from clt group by all),
j as (select co.id, co.total_amount, cast(co.total_amount as decimal(28,10)) as amt, s.ls, coalesce(s.n, 0) as line_count from co left join s on co.id = s.order_id)
select id, total_amount, cast(ls as double) as line_sum, line_count, cast(round(amt - ls, 2) as double) as difference from j
where (amt is null) <> (ls is null) or (amt is not null and ls is not null and abs(amt - ls) > 0.005)
