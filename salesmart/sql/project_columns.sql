select price, name, id from menu_items
