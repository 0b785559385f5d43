-- Lines of 2024 whose product has upsell advice.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT count_if(upsell_status = 'success') / nullif(count(*), 0) AS upsell_line_share,
  coalesce(sum(item_revenue) FILTER (upsell_status = 'success'), 0) AS upsell_revenue,
  avg(CAST(margin_pct AS DOUBLE)) FILTER (upsell_status = 'success') AS upsell_avg_margin_pct
FROM cpo
