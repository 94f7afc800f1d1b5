with env as (select response_id, requested_at, body from api_responses
    where body is not null and json_valid(body) and json_type(body) = 'OBJECT'), l as (select response_id, cast(requested_at as timestamp) as requested_at, cast(json_extract(body, '$.items') as json[]) as items
  from env where json_type(body, '$.items') = 'ARRAY'),
u as (select response_id, requested_at, unnest(items) as it, unnest(range(len(items))) as i from l)
select response_id, requested_at, cast(i as int) as item_index, case when json_type(it, '$.id') in ('BIGINT', 'UBIGINT') then cast(json_extract(it, '$.id') as bigint) end as id, case when json_type(it, '$.menu_item_id') in ('BIGINT', 'UBIGINT') then cast(json_extract(it, '$.menu_item_id') as bigint) end as menu_item_id,
  case when json_type(it, '$.order_id') in ('BIGINT', 'UBIGINT') then cast(json_extract(it, '$.order_id') as bigint) end as order_id, case when json_type(it, '$.quantity') in ('BIGINT', 'UBIGINT') then cast(json_extract(it, '$.quantity') as bigint) end as quantity, case when json_type(it, '$.unit_price') in ('BIGINT', 'UBIGINT', 'DOUBLE') then cast(json_extract(it, '$.unit_price') as double) end as unit_price from u
