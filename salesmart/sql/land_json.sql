select response_id, url, cast(requested_at as timestamp) as requested_at, status, body, error from api_responses
