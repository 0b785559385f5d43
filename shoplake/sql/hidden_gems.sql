-- The 20 products with the best margin among those that sold under 1,000 units in 2024.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, sold AS (
  SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category, any_value(margin_pct) AS margin_pct,
    sum(units_sold) AS units, sum(item_revenue) AS revenue
  FROM cpo GROUP BY product_id HAVING sum(units_sold) < 1000
)
SELECT row_number() OVER (ORDER BY margin_pct DESC NULLS LAST, product_id) AS rank, * FROM sold QUALIFY rank <= 20
