select distinct category from menu_items
