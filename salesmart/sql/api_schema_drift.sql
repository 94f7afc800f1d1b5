with b as (select response_id, requested_at, body from api_responses where status = 200 and body is not null and json_valid(body)),
v as (select response_id, requested_at, regexp_replace(t.fullkey, '\[[0-9]+\]', '[]', 'g') as path,
    case t.type when 'OBJECT' then 'object' when 'ARRAY' then 'array' when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean'
      when 'NULL' then 'null' when 'DOUBLE' then 'decimal' else 'integer' end as json_type from b, json_tree(b.body) t)
select path, json_type, count(*) as value_count, count(distinct response_id) as responses, min(requested_at) as first_seen, max(requested_at) as last_seen
from v group by all
