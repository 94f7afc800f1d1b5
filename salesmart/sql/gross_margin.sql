with menu_o as (select *, row_number() over () as rn from menu_items),
menu_d as (select rn, id, establishment_id, trim(name, ' ') as name, trim(category, ' ') as category, (case when regexp_matches(price, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then try_cast(trim(price, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as double) end) as price, (case when regexp_matches(cost, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') then try_cast(trim(cost, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as double) end) as cost,
    is_available, is_vegan, is_gluten_free, created_at from menu_o),
menu_t as (select *, cast(round(cast(cast(price - cost as varchar) as decimal(38,20)), 2) as double) as gross_margin,
    cast(round(cast(cast(case when price <> 0 then (price - cost) / price * 100 end as varchar) as decimal(38,20)), 2) as double) as margin_percentage,
    case when price < 10 then 'Budget' when price between 10 and 20 then 'Standard' else 'Premium' end as price_category from menu_d) select id, price, cost, gross_margin from menu_t
