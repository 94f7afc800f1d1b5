with orders_o as (select *, row_number() over () as rn from cafe_orders),
co as (select created_at, establishment_id, id, payment_method, total_amount, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from orders_o) where k = 1),
co_p as (select *, (case when regexp_matches(trim(created_at), '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') then cast(try_cast(trim(created_at) as timestamptz) at time zone 'UTC' as timestamp) else try_cast(trim(created_at) as timestamp) end) as ts from co),
co_t as (select ts as created_at, establishment_id, id, trim(payment_method, ' ') as payment_method, total_amount,
    strftime(ts, '%Y-%m-%d') as order_date, cast(hour(ts) as int) as order_hour, strftime(ts, '%A') as day_of_week,
    strftime(ts, '%B') as month_name, (case when hour(ts) between 6 and 11 then 'Manhã' when hour(ts) between 12 and 14 then 'Almoço' when hour(ts) between 15 and 18 then 'Tarde' when hour(ts) between 19 and 23 then 'Noite' else 'Fora do horário' end) as day_period from co_p), lines_o as (select *, row_number() over () as rn from cafe_order_lines),
cl as (select id, menu_item_id, order_id, quantity, unit_price, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from lines_o) where k = 1),
clt as (select *, cast(round(cast(cast(quantity * unit_price as varchar) as decimal(38,20)), 2) as double) as total_price from cl), menu_o as (select *, row_number() over () as rn from menu_items),
menu_d as (select rn, id, establishment_id, trim(name, ' ') as name, trim(category, ' ') as category, (case when regexp_matches(price, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then try_cast(trim(price, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as double) end) as price, (case when regexp_matches(cost, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then try_cast(trim(cost, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as double) end) as cost,
    is_available, is_vegan, is_gluten_free, created_at from menu_o),
menu_t as (select *, cast(round(cast(cast(price - cost as varchar) as decimal(38,20)), 2) as double) as gross_margin,
    cast(round(cast(cast(case when price <> 0 then (price - cost) / price * 100 end as varchar) as decimal(38,20)), 2) as double) as margin_percentage,
    case when price < 10 then 'Budget' when price between 10 and 20 then 'Standard' else 'Premium' end as price_category from menu_d),
cm as (select * exclude (k, rn) from (select *, row_number() over (partition by id order by rn desc) as k from menu_t) where k = 1), cafes_n as (select *, regexp_replace(regexp_replace(seats, '\s*-\s*', '-', 'g'), '\+$', '-50') as seats_n from cafes),
cafes_b as (select *, try_cast(nullif(regexp_extract(seats_n, '^([0-9]+)', 1), '') as int) as min_s,
    try_cast(nullif(regexp_extract(seats_n, '-([0-9]+)$', 1), '') as int) as max_raw from cafes_n),
cafes_t0 as (select _c0, id, trim(name, ' ') as name, map_url, img_url, trim(location, ' ') as location,
    (case when lower(trim(has_sockets, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_sockets, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_sockets, (case when lower(trim(has_toilet, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_toilet, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_toilet, (case when lower(trim(has_wifi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_wifi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_wifi,
    (case when lower(trim(can_take_calls, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(can_take_calls, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as can_take_calls, seats_n as seats, min_s as min_seats, case when regexp_matches(seats_n, '-[0-9]+$') then max_raw else min_s end as max_seats,
    cast((cast(min_s as bigint) + cast(case when regexp_matches(seats_n, '-[0-9]+$') then max_raw else min_s end as bigint)) // 2 as int) as avg_seats from cafes_b),
cafes_t as (select *, case when avg_seats < 10 then 'Coffee Stand / To Go'
    when avg_seats > 40 and coalesce(has_wifi, false) and coalesce(has_sockets, false) then 'Co-working Friendly'
    when avg_seats > 40 then 'Large Cafe' else 'Standard Cafe' end as establishment_type from cafes_t0),
cc as (select * exclude (k) from (select *, row_number() over (partition by id order by cast(_c0 as decimal(38,0)) desc) as k from cafes_t) where k = 1)
select clt.id, clt.order_id, clt.menu_item_id, clt.quantity, clt.unit_price, clt.total_price, o.created_at, o.order_date, o.day_period,
  o.payment_method, o.establishment_id, m.name as item_name, m.category, m.price_category, c.establishment_type
from clt left join co_t o on clt.order_id = o.id left join cm m on (case when regexp_matches(m.id, '^[0-9]+$') then try_cast(m.id as bigint) end) = clt.menu_item_id
left join cc c on (case when regexp_matches(c.id, '^[0-9]+$') then try_cast(c.id as bigint) end) = o.establishment_id
