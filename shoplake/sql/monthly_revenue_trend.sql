-- Revenue, orders and customers of each month of 2024.
WITH cco AS (SELECT * FROM ({rpt_cco_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT year_month, sum(order_revenue) AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS customers FROM cco GROUP BY year_month
