-- Customer dimension: orders, lifetime value and segment, and churn risk at the date of the newest order.
WITH stg_customers AS ({stg_customers}), stg_orders AS ({stg_orders}),
newest AS (SELECT max(order_date) AS as_of FROM stg_orders),
bought AS (
  SELECT customer_id, count(*) AS n, sum(total_amount) AS spent, avg(CAST(total_amount AS DOUBLE)) AS mean,
    max(order_date) AS last_date, min(order_date) AS first_date
  FROM stg_orders GROUP BY customer_id
), joined AS (
  SELECT c.*, b.*  EXCLUDE (customer_id), coalesce(b.spent, 0) AS value, date_diff('day', b.last_date, newest.as_of) AS days
  FROM stg_customers c LEFT JOIN bought b USING (customer_id), newest
)
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS customer_name, email, phone, city, country, created_date,
  coalesce(n, 0) AS order_count, CAST(value AS DECIMAL(38,9)) AS total_lifetime_value, coalesce(mean, 0) AS avg_order_value,
  last_date AS last_purchase_date, first_date AS first_purchase_date, days AS days_since_last_purchase,
  CASE WHEN value >= 10000 THEN 'Platinum' WHEN value >= 5000 THEN 'Gold' WHEN value >= 1000 THEN 'Silver' ELSE 'Bronze' END AS customer_segment,
  CASE WHEN days > 365 THEN 'Churned' WHEN days > 180 THEN 'At Risk' WHEN days > 90 THEN 'Cooling' ELSE 'Active' END AS churn_risk,
  now() AT TIME ZONE 'UTC' AS updated_at
FROM joined
