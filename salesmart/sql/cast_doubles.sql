select id, (case when regexp_matches(price, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then try_cast(trim(price, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as double) end) as price, (case when regexp_matches(cost, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then try_cast(trim(cost, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as double) end) as cost from menu_items
