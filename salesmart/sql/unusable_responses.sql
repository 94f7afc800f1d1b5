select response_id, cast(requested_at as timestamp) as requested_at, body,
  case when body is null or regexp_matches(body, '^\s*$') then 'empty' when not json_valid(body) then 'malformed'
  when json_type(body) <> 'OBJECT' then 'not_object'
  when coalesce(json_type(body, '$.order'), '') <> 'OBJECT' and coalesce(json_type(body, '$.items'), '') <> 'ARRAY' then 'no_content' end as reason
from api_responses where status = 200 and reason is not null
