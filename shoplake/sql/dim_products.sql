-- Product dimension with margin percentage (half away from zero) and stock flag.
WITH stg_products AS ({stg_products})
SELECT product_id, product_name, category, sub_category, brand, unit_price, cost_price,
  CASE WHEN unit_price > 0 AND cost_price IS NOT NULL THEN
    CAST(round(CAST((unit_price - cost_price) * 100 AS DOUBLE) / CAST(unit_price AS DOUBLE)
      + sign(unit_price - cost_price) * 1e-9, 2) AS DECIMAL(38,2)) END AS margin_pct,
  stock_quantity, coalesce(stock_quantity > 0, false) AS is_active, created_at,
  now() AT TIME ZONE 'UTC' AS updated_at
FROM stg_products
