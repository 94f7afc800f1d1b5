with v as (select id, created_at, establishment_id, payment_method, total_amount, count(*) as n from cafe_orders group by all)
select id, cast(sum(n) as bigint) as copies, count(*) as versions from v group by id having sum(n) >= 2
