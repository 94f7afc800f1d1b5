with env as (select response_id, requested_at, body from api_responses
    where body is not null and json_valid(body) and json_type(body) = 'OBJECT'),
eo as (select response_id, cast(requested_at as timestamp) as requested_at,
    case when json_type(o, '$.created_at') = 'VARCHAR' then json_extract_string(o, '$.created_at') end as created_at, case when json_type(o, '$.establishment_id') in ('BIGINT', 'UBIGINT') then cast(json_extract(o, '$.establishment_id') as bigint) end as establishment_id,
    case when json_type(o, '$.id') in ('BIGINT', 'UBIGINT') then cast(json_extract(o, '$.id') as bigint) end as id, case when json_type(o, '$.payment_method') = 'VARCHAR' then json_extract_string(o, '$.payment_method') end as payment_method, case when json_type(o, '$.total_amount') in ('BIGINT', 'UBIGINT', 'DOUBLE') then cast(json_extract(o, '$.total_amount') as double) end as total_amount
    from (select response_id, requested_at, json_extract(body, '$.order') as o from env where json_type(body, '$.order') = 'OBJECT')) select * from eo
