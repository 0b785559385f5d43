-- The 50 customers at risk or cooling with an insight that spent most last month.
SELECT row_number() OVER (ORDER BY revenue_last_month DESC, customer_id) AS rank, customer_id, customer_segment, churn_risk, lifetime_value_band,
  revenue_last_month, revenue_this_month, revenue_this_month - revenue_last_month AS trend, ai_insight
FROM ({mart_executive_summary_enriched}) WHERE churn_risk IN ('Cooling', 'At Risk') AND ai_status = 'success' QUALIFY rank <= 50
