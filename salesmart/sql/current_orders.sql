with orders_o as (select *, row_number() over () as rn from cafe_orders),
co as (select created_at, establishment_id, id, payment_method, total_amount, copies from (
    select *, row_number() over (partition by id order by rn desc) as k, count(*) over (partition by id) as copies from orders_o) where k = 1) select * from co
