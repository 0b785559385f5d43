-- Success of the newest replies about customers and products, and whether to publish them.
WITH judged AS (
  SELECT 'customer' AS subject_type, coalesce(status, '') = '' AS good, generated_at, customer_id AS subject_id, reply_id FROM ({customer_ai_raw})
  UNION ALL SELECT 'product', coalesce(status = '', false), generated_at, subject_id, reply_id
  FROM model_replies r SEMI JOIN ({product_prompts}) p ON p.product_id = r.subject_id WHERE subject_type = 'product'
), latest AS (
  FROM judged QUALIFY row_number() OVER (PARTITION BY subject_type, subject_id ORDER BY generated_at DESC NULLS LAST, reply_id DESC) = 1
), counted AS (
  SELECT kind AS subject_type, count(good) AS subjects, count_if(good) AS successes, count_if(NOT good) AS errors,
    count_if(good) / nullif(count(good), 0) AS success_rate, max(generated_at) AS newest_generated_at
  FROM (VALUES ('customer'), ('product')) kinds(kind) LEFT JOIN latest ON subject_type = kind GROUP BY kind
)
SELECT *, CASE WHEN success_rate > 0.95 THEN 'healthy' WHEN success_rate >= 0.90 THEN 'investigate' ELSE 'halt' END AS health,
  100 * errors > 5 * subjects AS hold_publication
FROM counted
