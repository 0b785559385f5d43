-- Lines of 2024 by the first class of advice whose keyword the text holds.
WITH cpo AS (SELECT * FROM ({rpt_cpo_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT CASE WHEN regexp_matches(upsell_strategy, 'bundle|pair|combin', 'i') THEN 'Bundle'
    WHEN regexp_matches(upsell_strategy, 'premium|pro|deluxe|upgrade', 'i') THEN 'Premium Upgrade'
    WHEN regexp_matches(upsell_strategy, 'accessory|add.on|complement', 'is') THEN 'Accessory Add-on'
    WHEN regexp_matches(upsell_strategy, 'subscription|plan|renew', 'i') THEN 'Subscription' ELSE 'Cross-Category' END AS upsell_class,
  category, count(*) AS lines
FROM cpo WHERE upsell_status = 'success' GROUP BY ALL
