select _c0, (case when lower(trim(has_sockets, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_sockets, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_sockets, (case when lower(trim(has_toilet, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_toilet, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_toilet, (case when lower(trim(has_wifi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(has_wifi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as has_wifi, (case when lower(trim(can_take_calls, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('1','t','true','y','yes') then true when lower(trim(can_take_calls, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) in ('0','f','false','n','no') then false end) as can_take_calls from cafes
