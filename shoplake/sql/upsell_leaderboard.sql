-- The 50 products with advice that earned most in 2024.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, sold AS (
  SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category, sum(item_revenue) AS revenue, sum(units_sold) AS units,
    any_value(margin_pct) AS margin_pct, any_value(upsell_strategy) AS upsell_strategy
  FROM cpo WHERE upsell_status = 'success' GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS rank, * FROM sold QUALIFY rank <= 50
