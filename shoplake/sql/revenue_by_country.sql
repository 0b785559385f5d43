-- Revenue of 2024 by shipping country, and its share.
WITH cco AS (SELECT * FROM ({rpt_cco_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT country, sum(order_revenue) AS revenue, count(DISTINCT customer_id) AS customers, count(*) AS orders,
  CAST(sum(order_revenue) AS DOUBLE) / nullif((SELECT CAST(sum(order_revenue) AS DOUBLE) FROM cco), 0) AS revenue_share
FROM cco GROUP BY country
