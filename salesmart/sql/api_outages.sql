with calls as (select url, response_id, requested_at, coalesce(status >= 400, true) as failed, row_number() over w as n,
    lead(requested_at) over w as next_at from api_responses window w as (partition by url order by requested_at, response_id)),
runs as (select *, n - row_number() over (partition by url, failed order by n) as run from calls),
o as (select url, arg_min(response_id, n) as first_response_id, arg_min(requested_at, n) as started_at, count(*) as failed_calls,
    max(n) as last_n from runs where failed group by url, run)
select o.url, first_response_id, started_at, failed_calls, c.next_at as recovered_at,
  (epoch_us(c.next_at) - epoch_us(started_at)) // 1000000 as outage_seconds
from o join calls c on c.url = o.url and c.n = o.last_n
