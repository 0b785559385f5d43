-- Customers at risk and cooling by segment, with last month's revenue.
SELECT customer_segment, coalesce(sum(revenue_last_month) FILTER (churn_risk = 'At Risk'), 0) AS at_risk_revenue, count_if(churn_risk = 'At Risk') AS at_risk_customers,
  coalesce(sum(revenue_last_month) FILTER (churn_risk = 'Cooling'), 0) AS cooling_revenue, count_if(churn_risk = 'Cooling') AS cooling_customers
FROM ({mart_executive_summary_enriched}) WHERE churn_risk IN ('At Risk', 'Cooling') GROUP BY customer_segment
