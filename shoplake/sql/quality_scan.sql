-- Rows of the star schema that break a rule; NULL breaks every rule.
WITH o AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS held FROM ({fct_orders})), c AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS held FROM ({dim_customers})),
p AS ({dim_products}),
found AS (
  SELECT 'fct_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) AS evaluated, count_if(order_id IS NULL) AS failed FROM o
  UNION ALL SELECT 'fct_orders', 'order_id', 'unique', count(*), count_if(order_id IS NULL OR held > 1) FROM o
  UNION ALL SELECT 'fct_orders', 'order_date', 'not_future', count(*), count_if(order_date IS NULL OR order_date > current_date) FROM o
  UNION ALL SELECT 'fct_orders', 'total_amount', 'non_negative', count(*), count_if(total_amount IS NULL OR total_amount < 0) FROM o
  UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', count(*), count_if(customer_id IS NULL) FROM c
  UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', count(*), count_if(customer_id IS NULL OR held > 1) FROM c
  UNION ALL SELECT 'dim_customers', 'email', 'contains_at', count(*), count_if(email IS NULL OR NOT contains(email, '@')) FROM c
  UNION ALL SELECT 'dim_products', 'product_id', 'not_null', count(*), count_if(product_id IS NULL) FROM p
  UNION ALL SELECT 'dim_products', 'unit_price', 'positive', count(*), count_if(unit_price IS NULL OR unit_price <= 0) FROM p
)
SELECT *, (evaluated - failed) / nullif(evaluated, 0) AS pass_ratio FROM found
