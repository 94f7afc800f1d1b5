with env as (select response_id, requested_at, body from api_responses
    where body is not null and json_valid(body) and json_type(body) = 'OBJECT'),
eo as (select response_id, cast(requested_at as timestamp) as requested_at,
    case when json_type(o, '$.created_at') = 'VARCHAR' then json_extract_string(o, '$.created_at') end as created_at, case when json_type(o, '$.establishment_id') in ('BIGINT', 'UBIGINT') then cast(json_extract(o, '$.establishment_id') as bigint) end as establishment_id,
    case when json_type(o, '$.id') in ('BIGINT', 'UBIGINT') then cast(json_extract(o, '$.id') as bigint) end as id, case when json_type(o, '$.payment_method') = 'VARCHAR' then json_extract_string(o, '$.payment_method') end as payment_method, case when json_type(o, '$.total_amount') in ('BIGINT', 'UBIGINT', 'DOUBLE') then cast(json_extract(o, '$.total_amount') as double) end as total_amount
    from (select response_id, requested_at, json_extract(body, '$.order') as o from env where json_type(body, '$.order') = 'OBJECT')),
feo as (select * exclude (k) from (select *, row_number() over (partition by id order by response_id) as k from eo where id is not null) where k = 1), t as (select requested_at, (case when regexp_matches(trim(created_at), '([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') then cast(try_cast(trim(created_at) as timestamptz) at time zone 'UTC' as timestamp) else try_cast(trim(created_at) as timestamp) end) as ts from feo),
l as (select strftime(requested_at, '%Y-%m-%d') as fetch_date, cast(trunc((epoch_us(requested_at) - epoch_us(ts)) / 1000000) as bigint) as lag_seconds from t where ts is not null)
select fetch_date, count(*) as orders, count(*) filter (where lag_seconds > 3600) as late_orders, max(lag_seconds) as max_lag_seconds,
  cast(quantile_disc(lag_seconds, 0.5) as bigint) as median_lag_seconds from l group by all
