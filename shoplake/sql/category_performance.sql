-- Revenue, share, margin and units of 2024 by category.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT category, sum(item_revenue) AS revenue, CAST(sum(item_revenue) AS DOUBLE) / nullif((SELECT CAST(sum(item_revenue) AS DOUBLE) FROM cpo), 0) AS revenue_share,
  avg(CAST(margin_pct AS DOUBLE)) AS avg_margin_pct, sum(units_sold) AS units
FROM cpo GROUP BY category
