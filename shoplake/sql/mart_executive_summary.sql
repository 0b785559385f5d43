-- Masked customers with their top category and their orders in the newest month and the one before.
WITH dim AS ({dim_customers_analyst}), top_category AS ({top_category}), fct_orders AS ({fct_orders}),
newest AS (SELECT date_trunc('month', max(order_date))::DATE AS this_month FROM fct_orders),
recent AS (
  SELECT customer_id,
    count(*) FILTER (order_date >= this_month) AS orders_now, sum(total_amount) FILTER (order_date >= this_month) AS revenue_now,
    count(*) FILTER (order_date < this_month) AS orders_before, sum(total_amount) FILTER (order_date < this_month) AS revenue_before
  FROM fct_orders, newest WHERE order_date >= this_month - INTERVAL 1 MONTH GROUP BY customer_id
)
SELECT d.customer_id, d.customer_segment, d.churn_risk, d.city, d.country, d.created_date AS customer_since, d.order_count,
  d.last_purchase_date, d.first_purchase_date, d.days_since_last_purchase, d.lifetime_value_band, t.top_category, t.top_category_spend,
  coalesce(r.orders_now, 0) AS orders_this_month, coalesce(r.revenue_now, 0) AS revenue_this_month,
  coalesce(r.orders_before, 0) AS orders_last_month, coalesce(r.revenue_before, 0) AS revenue_last_month, d.updated_at
FROM dim d LEFT JOIN top_category t USING (customer_id) LEFT JOIN recent r USING (customer_id)
