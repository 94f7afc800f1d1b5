with cafes_n as (select *, regexp_replace(regexp_replace(seats, '\s*-\s*', '-', 'g'), '\+$', '-50') as seats_n from cafes),
cafes_b as (select *, try_cast(nullif(regexp_extract(seats_n, '^([0-9]+)', 1), '') as int) as min_s,
    try_cast(nullif(regexp_extract(seats_n, '-([0-9]+)$', 1), '') as int) as max_raw from cafes_n),
cafes_t0 as (select _c0, id, trim(name, ' ') as name, map_url, img_url, trim(location, ' ') as location,
    (case when lower(trim(has_sockets, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_sockets, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_sockets, (case when lower(trim(has_toilet, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_toilet, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_toilet, (case when lower(trim(has_wifi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_wifi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_wifi,
    (case when lower(trim(can_take_calls, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(can_take_calls, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as can_take_calls, seats_n as seats, min_s as min_seats, case when regexp_matches(seats_n, '-[0-9]+$') then max_raw else min_s end as max_seats,
    cast((cast(min_s as bigint) + cast(case when regexp_matches(seats_n, '-[0-9]+$') then max_raw else min_s end as bigint)) // 2 as int) as avg_seats from cafes_b),
cafes_t as (select *, case when avg_seats < 10 then 'Coffee Stand / To Go'
    when avg_seats > 40 and coalesce(has_wifi, false) and coalesce(has_sockets, false) then 'Co-working Friendly'
    when avg_seats > 40 then 'Large Cafe' else 'Standard Cafe' end as establishment_type from cafes_t0), w as (select *, lag(_c0) over p as previous_c0,
  list_filter([case when name is distinct from lag(name) over p then 'name' end, case when map_url is distinct from lag(map_url) over p then 'map_url' end, case when img_url is distinct from lag(img_url) over p then 'img_url' end, case when location is distinct from lag(location) over p then 'location' end, case when has_sockets is distinct from lag(has_sockets) over p then 'has_sockets' end, case when has_toilet is distinct from lag(has_toilet) over p then 'has_toilet' end, case when has_wifi is distinct from lag(has_wifi) over p then 'has_wifi' end, case when can_take_calls is distinct from lag(can_take_calls) over p then 'can_take_calls' end, case when seats is distinct from lag(seats) over p then 'seats' end, case when min_seats is distinct from lag(min_seats) over p then 'min_seats' end, case when max_seats is distinct from lag(max_seats) over p then 'max_seats' end, case when avg_seats is distinct from lag(avg_seats) over p then 'avg_seats' end, case when establishment_type is distinct from lag(establishment_type) over p then 'establishment_type' end], lambda x: x is not null) as changed
  from cafes_t window p as (partition by id order by cast(_c0 as decimal(38,0))))
select id, _c0, previous_c0, changed from w where previous_c0 is not null
