-- Share of the revenue of 2024 that the tenth of customers with the highest spend brought, with ties.
WITH cco AS (SELECT * FROM ({rpt_cco_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, spent AS (SELECT customer_id, sum(order_revenue) AS spend FROM cco GROUP BY customer_id),
placed AS (SELECT spend, row_number() OVER (ORDER BY spend DESC NULLS LAST) AS place, count(*) OVER () AS n FROM spent),
cut AS (SELECT spend AS least FROM placed WHERE place = (n + 9) // 10)
SELECT count(*) AS customers, count_if(spend >= least) AS top_customers, sum(spend) FILTER (spend >= least) AS top_revenue, sum(spend) AS total_revenue,
  CAST(sum(spend) FILTER (spend >= least) AS DOUBLE) / nullif(CAST(sum(spend) AS DOUBLE), 0) AS top_share
FROM spent, cut
