select * from cafe_orders
