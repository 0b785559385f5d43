-- Last month's revenue from customers at risk, and the share of customers with an insight.
SELECT sum(revenue_last_month) FILTER (churn_risk IN ('Cooling', 'At Risk')) AS revenue_at_risk,
  CAST(sum(revenue_last_month) FILTER (churn_risk = 'At Risk') AS DOUBLE) / nullif(count_if(churn_risk = 'At Risk'), 0) AS avg_revenue_at_risk,
  count_if(ai_status = 'success') / nullif(count(*), 0) AS insight_coverage
FROM ({mart_executive_summary_enriched})
