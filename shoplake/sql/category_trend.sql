-- Revenue of each month of 2024 by category.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT year_month, category, sum(item_revenue) AS revenue FROM cpo GROUP BY ALL
