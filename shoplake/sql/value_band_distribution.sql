-- Customers of 2024 by lifetime value, and the share of each band.
WITH cco AS (SELECT * FROM ({rpt_cco_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT lifetime_value_band, count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / sum(count(DISTINCT customer_id)) OVER () AS share
FROM cco GROUP BY lifetime_value_band
