-- Customers of 2024 by segment and by new or returning orders.
WITH cco AS (SELECT * FROM ({rpt_cco_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT customer_segment, customer_type, count(DISTINCT customer_id) AS customers FROM cco GROUP BY ALL
