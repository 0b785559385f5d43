-- Customers by the first class of retention advice whose keyword the text holds.
SELECT CASE WHEN regexp_matches(strategy, 'offer|discount|voucher|promo', 'i') THEN 'Offer/Discount'
    WHEN regexp_matches(strategy, 're-engage|re-activation|lapsed|win.back|winback', 'is') THEN 'Win-back'
    WHEN regexp_matches(strategy, 'loyal|reward|tier|vip|exclusive', 'i') THEN 'Loyalty Reward'
    WHEN regexp_matches(strategy, 'product|recommend|suggest|upsell|cross', 'i') THEN 'Product Rec' ELSE 'Personalised Outreach' END AS strategy_class,
  count(*) AS customers
FROM ({customer_concierge}) GROUP BY ALL
