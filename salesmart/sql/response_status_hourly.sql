select cast(date_trunc('hour', cast(requested_at as timestamp)) as timestamp) as hour_start, status, count(*) as responses, count(error) as errors
from api_responses group by all
