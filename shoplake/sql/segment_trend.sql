-- Customers and revenue of each month of 2024 by segment, and the share of the month.
WITH cco AS (SELECT * FROM ({rpt_cco_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT year_month, customer_segment, count(DISTINCT customer_id) AS customers, sum(order_revenue) AS revenue,
  CAST(sum(order_revenue) AS DOUBLE) / nullif(CAST(sum(sum(order_revenue)) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS revenue_share
FROM cco GROUP BY year_month, customer_segment
