-- Growth of each category in the newest month of 2024.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, months AS (SELECT category, year_month, sum(item_revenue) AS revenue FROM cpo GROUP BY ALL),
newest AS (SELECT max(year_month) AS latest, strftime(strptime(max(year_month), '%Y-%m') - INTERVAL 1 MONTH, '%Y-%m') AS before FROM months),
grown AS (
  SELECT m.category, m.year_month AS latest_month, m.revenue AS latest_revenue, p.revenue AS prev_revenue,
    CAST(m.revenue - p.revenue AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) AS growth
  FROM newest JOIN months m ON m.year_month = latest LEFT JOIN months p ON p.year_month = before AND p.category IS NOT DISTINCT FROM m.category
)
SELECT *, CASE WHEN growth IS NOT NULL THEN rank() OVER (ORDER BY growth DESC NULLS LAST) END AS growth_rank FROM grown
