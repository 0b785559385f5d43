-- Monthly revenue per shipping country with new and repeat customers.
WITH stg_orders AS ({stg_orders}),
dated AS (SELECT *, date_trunc('month', order_date)::DATE AS m FROM stg_orders WHERE order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS fm FROM dated GROUP BY customer_id),
agg AS (
  SELECT d.m AS summary_date, d.shipping_country AS country,
    count(DISTINCT d.order_id) AS order_count, count(DISTINCT d.customer_id) AS unique_customers,
    sum(d.total_amount) AS gross_revenue,
    sum(CAST(d.total_amount * 100 AS HUGEINT)) AS cents, count(d.total_amount) AS priced,
    count(DISTINCT CASE WHEN f.fm = d.m THEN d.customer_id END) AS new_customers,
    count(DISTINCT CASE WHEN f.fm < d.m THEN d.customer_id END) AS repeat_customers
  FROM dated d JOIN firsts f USING (customer_id)
  GROUP BY 1, 2
)
SELECT summary_date, country, CAST(order_count AS BIGINT) AS order_count,
  CAST(unique_customers AS BIGINT) AS unique_customers, CAST(gross_revenue AS DECIMAL(38,9)) AS gross_revenue,
  CASE WHEN priced > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) AS DECIMAL(38,2)) / 100 END
    AS avg_order_value,
  CAST(new_customers AS BIGINT) AS new_customers, CAST(repeat_customers AS BIGINT) AS repeat_customers,
  now() AT TIME ZONE 'UTC' AS updated_at
FROM agg
