-- How many key checks of the star schema pass.
WITH o AS ({fct_orders}), c AS ({dim_customers}), p AS ({dim_products}), m AS ({mart_revenue_summary}),
checks AS (
  SELECT 'dim_customers / uniqueKey' AS name, count(*) AS n FROM (SELECT customer_id FROM c GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_customers / nonNull', count_if(customer_id IS NULL) FROM c
  UNION ALL SELECT 'fct_orders / uniqueKey', count(*) FROM (SELECT order_id FROM o GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'fct_orders / nonNull', count_if(order_id IS NULL OR customer_id IS NULL OR order_date IS NULL) FROM o
  UNION ALL SELECT 'dim_products / uniqueKey', count(*) FROM (SELECT product_id FROM p GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_products / nonNull', count_if(product_id IS NULL OR product_name IS NULL) FROM p
  UNION ALL SELECT 'mart_revenue_summary / nonNull', count_if(summary_date IS NULL OR country IS NULL) FROM m
)
SELECT count(*) AS checks, count_if(n = 0) AS passed, count_if(n = 0) / count(*) AS pass_rate, sum(n) AS violations,
  coalesce(string_agg('ASSERTION: ' || name, ', ' ORDER BY name) FILTER (n > 0), '') AS failing_checks
FROM checks
