-- The second half of 2024 against the 184 days before it.
WITH cco AS ({rpt_cco_dashboard}),
measured AS (
  SELECT order_date >= DATE '2024-07-01' AS is_current, CAST(sum(order_revenue) AS DOUBLE) AS revenue, CAST(count(*) AS DOUBLE) AS orders,
    CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers
  FROM cco WHERE order_date BETWEEN DATE '2024-07-01' - 184 AND DATE '2024-12-31' GROUP BY 1
), long AS (UNPIVOT measured ON revenue, orders, customers INTO NAME measure VALUE amount),
sides AS (SELECT measure, max(amount) FILTER (is_current) AS current, max(amount) FILTER (NOT is_current) AS previous FROM long GROUP BY measure)
SELECT measure, current, previous, current - previous AS change, (current - previous) / nullif(previous, 0) AS pct_change FROM sides
