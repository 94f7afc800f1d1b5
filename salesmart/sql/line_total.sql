select id, quantity, unit_price, cast(round(cast(cast(quantity * unit_price as varchar) as decimal(38,20)), 2) as double) as total_price from cafe_order_lines
