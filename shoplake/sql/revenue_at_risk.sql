-- Revenue of the trailing year from customers that are cooling or at risk.
WITH cco AS ({rpt_cco_dashboard})
SELECT customer_segment, churn_risk, sum(order_revenue) AS revenue, count(DISTINCT customer_id) AS customers, count(*) AS orders, avg(CAST(order_revenue AS DOUBLE)) AS avg_order_value
FROM cco WHERE churn_risk IN ('Cooling', 'At Risk') AND order_date >= (SELECT max(order_date) - INTERVAL 12 MONTH FROM cco)
GROUP BY customer_segment, churn_risk
