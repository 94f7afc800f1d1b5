with lines_o as (select *, row_number() over () as rn from cafe_order_lines),
cl as (select id, menu_item_id, order_id, quantity, unit_price, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from lines_o) where k = 1),
clt as (select *, cast(round(cast(cast(quantity * unit_price as varchar) as decimal(38,20)), 2) as double) as total_price from cl),
orders_o as (select *, row_number() over () as rn from cafe_orders),
co as (select created_at, establishment_id, id, payment_method, total_amount, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from orders_o) where k = 1),
co_d as (select id, cast((case when regexp_matches(trim(created_at), '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') then cast(try_cast(trim(created_at) as timestamptz) at time zone 'UTC' as timestamp) else try_cast(trim(created_at) as timestamp) end) as date) as day from co),
menu_o as (select *, row_number() over () as rn, regexp_replace(created_at, '^\s+|\s+$', '', 'g') as t from menu_items),
ls as (select case when regexp_matches(id, '^[0-9]+$') then try_cast(id as bigint) end as menu_item_id, rn,
    (case when regexp_matches(price, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then try_cast(trim(price, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as double) end) as price,
    (case when regexp_matches(cost, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then try_cast(trim(cost, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as double) end) as cost,
    case when regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_cast(t as date)
         when regexp_matches(t, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') then try_cast(replace(t, '/', '-') as date)
         when regexp_matches(t, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') then cast(try_strptime(t, '%d/%m/%Y') as date) end as listed_on from menu_o),
ld as (select * from ls where menu_item_id is not null qualify row_number() over (partition by menu_item_id, listed_on order by rn desc) = 1),
lp as (select *, lead(listed_on) over w as next_listed_on, row_number() over w as k from ld
    window w as (partition by menu_item_id order by listed_on nulls first)),
s as (select menu_item_id, day, quantity, cast(total_price as decimal(28,10)) as rv from clt join co_d on order_id = co_d.id where day is not null)
select lp.menu_item_id, listed_on, next_listed_on, price, cost, cast(coalesce(sum(quantity), 0) as bigint) as quantity,
  cast(round(sum(rv), 2) as double) as revenue, cast(round(sum(rv) - sum(cast(quantity as decimal(20,0)) * cast(cost as decimal(17,8))), 2) as double) as gross_profit
from lp left join s on s.menu_item_id = lp.menu_item_id and (k = 1 or day >= listed_on) and (next_listed_on is null or day < next_listed_on)
group by all
