-- Headline revenue, customers and orders of 2024.
WITH cco AS (SELECT * FROM ({rpt_cco_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT sum(order_revenue) AS revenue, count(DISTINCT customer_id) AS customers, count(*) AS orders, avg(CAST(order_revenue AS DOUBLE)) AS avg_order_value,
  count_if(customer_type = 'New') AS new_orders, count_if(customer_type = 'Returning') AS returning_orders,
  count_if(customer_type = 'Returning') / nullif(count(*), 0) AS repeat_rate,
  CAST(sum(order_revenue) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
FROM cco
