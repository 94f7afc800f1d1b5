select created_at, establishment_id, id, payment_method, total_amount,
  case when (case when regexp_matches(trim(created_at), '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') then cast(try_cast(trim(created_at) as timestamptz) at time zone 'UTC' as timestamp) else try_cast(trim(created_at) as timestamp) end) is null then 'created_at' when establishment_id is null then 'establishment_id' when total_amount is null then 'total_amount' end as reason
from cafe_orders where reason is not null
