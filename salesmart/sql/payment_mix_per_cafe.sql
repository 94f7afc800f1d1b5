with orders_o as (select *, row_number() over () as rn from cafe_orders),
co as (select created_at, establishment_id, id, payment_method, total_amount, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from orders_o) where k = 1), c as (select establishment_id, lower(trim(payment_method, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) as payment_method, count(*) as orders from co
  where establishment_id is not null group by all) select *, orders / sum(orders) over (partition by establishment_id) as share from c
