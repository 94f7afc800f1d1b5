with lines_o as (select *, row_number() over () as rn from cafe_order_lines),
cl as (select id, menu_item_id, order_id, quantity, unit_price, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from lines_o) where k = 1),
clt as (select *, cast(round(cast(cast(quantity * unit_price as varchar) as decimal(38,20)), 2) as double) as total_price from cl), b as (select distinct order_id, menu_item_id as item from cl where quantity > 0),
n as (select count(distinct order_id) as total from b), s as (select item, count(*) as c from b group by item),
p as (select x.item as item_a, y.item as item_b, count(*) as orders from b x join b y on x.order_id = y.order_id and x.item < y.item group by all having count(*) >= 10)
select item_a, item_b, orders, orders / total as support, (orders / total) / ((sa.c / total) * (sb.c / total)) as lift
from p, n, s sa, s sb where sa.item = item_a and sb.item = item_b
