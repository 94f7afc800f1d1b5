with cafes_n as (select *, regexp_replace(regexp_replace(seats, '\s*-\s*', '-', 'g'), '\+$', '-50') as seats_n from cafes),
cafes_b as (select *, try_cast(nullif(regexp_extract(seats_n, '^([0-9]+)', 1), '') as int) as min_s,
    try_cast(nullif(regexp_extract(seats_n, '-([0-9]+)$', 1), '') as int) as max_raw from cafes_n),
cafes_t0 as (select _c0, id, trim(name, ' ') as name, map_url, img_url, trim(location, ' ') as location,
    (case when lower(trim(has_sockets, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_sockets, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_sockets, (case when lower(trim(has_toilet, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_toilet, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_toilet, (case when lower(trim(has_wifi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_wifi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_wifi,
    (case when lower(trim(can_take_calls, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(can_take_calls, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as can_take_calls, seats_n as seats, min_s as min_seats, case when regexp_matches(seats_n, '-[0-9]+$') then max_raw else min_s end as max_seats,
    cast((cast(min_s as bigint) + cast(case when regexp_matches(seats_n, '-[0-9]+$') then max_raw else min_s end as bigint)) // 2 as int) as avg_seats from cafes_b),
cafes_t as (select *, case when avg_seats < 10 then 'Coffee Stand / To Go'
    when avg_seats > 40 and coalesce(has_wifi, false) and coalesce(has_sockets, false) then 'Co-working Friendly'
    when avg_seats > 40 then 'Large Cafe' else 'Standard Cafe' end as establishment_type from cafes_t0),
cc as (select * exclude (k) from (select *, row_number() over (partition by id order by cast(_c0 as decimal(38,0)) desc) as k from cafes_t) where k = 1) select * from cc
