-- Share of each month's new customers who order again up to a year later.
WITH dated AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month FROM ({fct_orders}) WHERE order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
steps AS (
  SELECT s.*, k AS months_since, (cohort_month + to_months(CAST(k AS INTEGER)))::DATE AS month FROM sizes s, range(13) r(k)
  WHERE cohort_month + to_months(CAST(k AS INTEGER)) <= (SELECT max(month) FROM dated)
), active AS (SELECT cohort_month, month, count(DISTINCT customer_id) AS n FROM dated JOIN cohorts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_size AS retention_rate
FROM steps LEFT JOIN active USING (cohort_month, month)
