select 'cafes_table' as table_name, count(*) as row_count from cafes union all select 'menu_items_table', count(*) from menu_items
union all select 'orders_table', count(*) from cafe_orders union all select 'order_items_table', count(*) from cafe_order_lines
