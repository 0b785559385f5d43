-- Revenue of Gold and Platinum customers from April to September 2024, in countries named like land.
WITH cco AS ({rpt_cco_dashboard})
SELECT country, sum(order_revenue) AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS customers FROM cco
WHERE customer_segment IN ('Gold', 'Platinum') AND country ILIKE '%land%' AND order_date BETWEEN DATE '2024-04-01' AND DATE '2024-09-30'
GROUP BY country
