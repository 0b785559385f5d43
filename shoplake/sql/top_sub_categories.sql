-- The 15 sub-categories with the most units sold in 2024.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, sold AS (SELECT sub_category, sum(units_sold) AS units, sum(item_revenue) AS revenue FROM cpo GROUP BY sub_category)
SELECT row_number() OVER (ORDER BY units DESC NULLS LAST, sub_category NULLS LAST) AS rank, * FROM sold QUALIFY rank <= 15
