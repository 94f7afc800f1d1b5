with lines_o as (select *, row_number() over () as rn from cafe_order_lines),
cl as (select id, menu_item_id, order_id, quantity, unit_price, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from lines_o) where k = 1),
clt as (select *, cast(round(cast(cast(quantity * unit_price as varchar) as decimal(38,20)), 2) as double) as total_price from cl) select id, menu_item_id, order_id, quantity, unit_price from cl where order_id not in (select id from cafe_orders where id is not null)
