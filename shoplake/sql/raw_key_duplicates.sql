-- Trimmed keys on two or more rows of each raw feed.
WITH k AS (
  SELECT 'raw_customers' AS table_name, regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS key_value, source_file FROM raw_customers
  UNION ALL SELECT 'raw_orders', regexp_replace(order_id, '^\s+|\s+$', '', 'g'), source_file FROM raw_orders
  UNION ALL SELECT 'raw_order_items', regexp_replace(order_item_id, '^\s+|\s+$', '', 'g'), source_file FROM raw_order_items
  UNION ALL SELECT 'raw_products', regexp_replace(product_id, '^\s+|\s+$', '', 'g'), source_file FROM raw_products
)
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT source_file) AS BIGINT) AS file_count
FROM k WHERE key_value <> '' GROUP BY ALL HAVING count(*) > 1
