-- Revenue of 2024 per buyer and per unit, by brand, category and sub-category.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, named AS (
  SELECT 'brand' AS dimension, brand AS value, * FROM cpo
  UNION ALL SELECT 'category', category, * FROM cpo
  UNION ALL SELECT 'sub_category', sub_category, * FROM cpo
)
SELECT dimension, value, sum(item_revenue) AS revenue, sum(units_sold) AS units, count(DISTINCT customer_id) AS buyers,
  CAST(sum(item_revenue) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_buyer, CAST(sum(item_revenue) AS DOUBLE) / nullif(sum(units_sold), 0) AS revenue_per_unit
FROM named GROUP BY dimension, value
