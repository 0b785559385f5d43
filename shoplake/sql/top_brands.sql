-- The ten brands with the highest revenue in 2024.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, sold AS (SELECT brand, sum(item_revenue) AS revenue FROM cpo GROUP BY brand)
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, brand NULLS LAST) AS rank, * FROM sold QUALIFY rank <= 10
