-- The category on which each customer spent most.
WITH fct_orders AS ({fct_orders}), stg_order_items AS ({stg_order_items}), dim_products AS ({dim_products}),
spent AS (
  SELECT o.customer_id, p.category, sum(i.subtotal) AS spend
  FROM stg_order_items i JOIN fct_orders o USING (order_id) JOIN dim_products p USING (product_id)
  GROUP BY ALL
)
SELECT customer_id, category AS top_category, spend AS top_category_spend FROM spent
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC NULLS LAST, category ASC NULLS LAST) = 1
