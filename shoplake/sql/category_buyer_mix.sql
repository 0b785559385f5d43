-- Buyers of 2024 by category, and how many of them bought for the first time ever.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, firsts AS (SELECT customer_id, min(order_date) AS first_date FROM ({fct_orders}) GROUP BY customer_id),
counted AS (
  SELECT category, count(DISTINCT customer_id) AS buyers, count(DISTINCT CASE WHEN order_date = first_date THEN customer_id END) AS new_buyers
  FROM cpo LEFT JOIN firsts USING (customer_id) GROUP BY category
)
SELECT category, buyers, new_buyers, buyers - new_buyers AS repeat_buyers, new_buyers / nullif(buyers, 0) AS new_share FROM counted
