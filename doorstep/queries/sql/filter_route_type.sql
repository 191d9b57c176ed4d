SELECT * FROM delivery_items WHERE route_type <> 'EXCLUDED'
