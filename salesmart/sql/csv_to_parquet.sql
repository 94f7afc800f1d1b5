select 'cafes' as file_name, true as written, count(*) as row_count from cafes union all select 'menu_items', true, count(*) from menu_items
union all select 'missing_catalogue', false, cast(null as bigint)
