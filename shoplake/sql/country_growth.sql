-- Revenue by month and country against the month before.
WITH mart AS ({mart_revenue_summary})
SELECT m.summary_date, m.country, m.gross_revenue AS revenue, p.gross_revenue AS prev_revenue,
  CAST(m.gross_revenue - p.gross_revenue AS DOUBLE) / nullif(CAST(p.gross_revenue AS DOUBLE), 0) AS growth
FROM mart m LEFT JOIN mart p ON p.country IS NOT DISTINCT FROM m.country AND p.summary_date = m.summary_date - INTERVAL 1 MONTH
