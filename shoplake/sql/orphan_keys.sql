-- Keys of facts that their dimension lacks, and customers that a model was never asked about.
WITH o AS ({fct_orders}), i AS ({stg_order_items})
SELECT 'order_customer' AS check_name, customer_id AS key_value, count(*) AS rows FROM o ANTI JOIN ({dim_customers}) c USING (customer_id) GROUP BY ALL
UNION ALL SELECT 'item_order', order_id, count(*) FROM i ANTI JOIN o USING (order_id) GROUP BY ALL
UNION ALL SELECT 'item_product', product_id, count(*) FROM i ANTI JOIN ({dim_products}) p USING (product_id) WHERE product_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'customer_insight', customer_id, 1 FROM ({customer_prompts}) a ANTI JOIN ({customer_concierge}) b USING (customer_id)
