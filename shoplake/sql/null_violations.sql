-- Required silver columns that are NULL, one row each.
WITH c AS ({stg_customers}), o AS ({stg_orders}), i AS ({stg_order_items}), p AS ({stg_products})
SELECT 'stg_customers' AS table_name, customer_id AS row_key, 'email' AS column_name FROM c WHERE email IS NULL
UNION ALL SELECT 'stg_orders', order_id, 'order_date' FROM o WHERE order_date IS NULL
UNION ALL SELECT 'stg_order_items', order_item_id, 'product_id' FROM i WHERE product_id IS NULL
UNION ALL SELECT 'stg_products', product_id, 'product_name' FROM p WHERE product_name IS NULL
