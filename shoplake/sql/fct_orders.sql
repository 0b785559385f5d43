-- Order fact over silver orders and lines (silver tables as their own queries define).
WITH stg_orders AS ({stg_orders}), stg_order_items AS ({stg_order_items}),
lines AS (
  SELECT order_id, count(*) AS n, avg(CAST(unit_price AS DOUBLE)) AS p FROM stg_order_items GROUP BY order_id
), firsts AS (
  SELECT customer_id, bool_or(order_date IS NULL) AS has_undated, min(order_date) AS first_date
  FROM stg_orders GROUP BY customer_id
)
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount,
  CAST(coalesce(l.n, 0) AS BIGINT) AS item_count, coalesce(l.p, 0.0) AS avg_item_price,
  o.shipping_city, o.shipping_country,
  coalesce(CASE WHEN f.has_undated THEN o.order_date IS NULL ELSE o.order_date = f.first_date END, false) AS is_first_order,
  o.updated_at
FROM stg_orders o LEFT JOIN lines l USING (order_id) LEFT JOIN firsts f USING (customer_id)
