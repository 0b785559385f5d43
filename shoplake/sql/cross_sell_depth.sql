-- From how many categories customers bought in 2024.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, bought AS (SELECT customer_id, count(DISTINCT category) AS categories FROM cpo GROUP BY customer_id)
SELECT count(*) AS customers, avg(categories) AS avg_categories, count_if(categories = 1) AS single_category_customers,
  count_if(categories = 1) / nullif(count(*), 0) AS single_category_share
FROM bought
