-- Product pairs that share two orders or more, against chance.
WITH baskets AS (
  SELECT DISTINCT i.order_id, i.product_id FROM ({stg_order_items}) i SEMI JOIN ({fct_orders}) o USING (order_id) SEMI JOIN ({dim_products}) p USING (product_id)
), sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 2
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
  orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
