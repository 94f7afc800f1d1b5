select id, (case when regexp_matches(trim(created_at), '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') then cast(try_cast(trim(created_at) as timestamptz) at time zone 'UTC' as timestamp) else try_cast(trim(created_at) as timestamp) end) as created_at from cafe_orders
