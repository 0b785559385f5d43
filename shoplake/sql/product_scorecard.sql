-- Headline product figures of 2024.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT sum(item_revenue) AS revenue, sum(units_sold) AS units, avg(CAST(unit_price AS DOUBLE)) AS avg_unit_price, avg(CAST(margin_pct AS DOUBLE)) AS avg_margin_pct, count(*) AS lines
FROM cpo
