-- Customers of 2024 by churn risk.
WITH cco AS (SELECT * FROM ({rpt_cco_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT churn_risk, count(DISTINCT customer_id) AS customers,
  CASE churn_risk WHEN 'Active' THEN 1 WHEN 'Cooling' THEN 2 WHEN 'At Risk' THEN 3 WHEN 'Churned' THEN 4 ELSE 5 END AS sort_order
FROM cco GROUP BY churn_risk
