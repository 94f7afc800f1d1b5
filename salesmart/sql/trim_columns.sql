select _c0, id, trim(name, ' ') as name, map_url, img_url, trim(location, ' ') as location, has_sockets, has_toilet, has_wifi, can_take_calls, seats from cafes
