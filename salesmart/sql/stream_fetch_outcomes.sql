select url, status, count(*) as responses, cast(max(requested_at) as timestamp) as last_requested_at from api_responses group by all
