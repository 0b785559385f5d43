-- The 20 products with the highest revenue in 2024.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, sold AS (
  SELECT product_name, category, sub_category, brand, sum(item_revenue) AS revenue, sum(units_sold) AS units, count(DISTINCT customer_id) AS buyers,
    avg(CAST(margin_pct AS DOUBLE)) AS avg_margin_pct
  FROM cpo GROUP BY product_name, category, sub_category, brand
)
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST, brand NULLS LAST) AS rank, *
FROM sold QUALIFY rank <= 20
