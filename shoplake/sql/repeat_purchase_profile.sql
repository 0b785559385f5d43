-- Orders per customer of 2024 by new or returning orders.
WITH cco AS (SELECT * FROM ({rpt_cco_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT customer_type, count(DISTINCT customer_id) AS customers, count(*) AS orders, count(*) / count(DISTINCT customer_id) AS orders_per_customer
FROM cco GROUP BY customer_type
