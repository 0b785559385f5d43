-- Revenue by month and country against its target, also for the year so far.
WITH mart AS ({mart_revenue_summary}),
targets AS (SELECT target_month, lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS place, sum(target_revenue) AS target FROM revenue_targets GROUP BY ALL),
met AS (
  SELECT m.summary_date, m.country, m.gross_revenue AS revenue, t.target
  FROM mart m LEFT JOIN targets t ON t.target_month = m.summary_date AND t.place = lower(regexp_replace(m.country, '^\s+|\s+$', '', 'g')) WHERE m.country IS NOT NULL
)
SELECT summary_date, country, revenue, target, CAST(revenue AS DOUBLE) / nullif(CAST(target AS DOUBLE), 0) AS attainment,
  sum(revenue) OVER so_far AS ytd_revenue, sum(target) OVER so_far AS ytd_target
FROM met WINDOW so_far AS (PARTITION BY country, year(summary_date) ORDER BY summary_date)
