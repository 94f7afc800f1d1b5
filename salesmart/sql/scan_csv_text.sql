select nullif(_c0, '') as _c0, nullif(id, '') as id, nullif(name, '') as name, nullif(map_url, '') as map_url, nullif(img_url, '') as img_url, nullif(location, '') as location, nullif(has_sockets, '') as has_sockets, nullif(has_toilet, '') as has_toilet, nullif(has_wifi, '') as has_wifi, nullif(can_take_calls, '') as can_take_calls, nullif(seats, '') as seats from cafes
