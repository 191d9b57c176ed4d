SELECT * FROM delivery_items
