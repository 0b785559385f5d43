-- Customers and products whose newest reply failed, with the prompt to repeat.
WITH asked AS (
  SELECT 'customer' AS subject_type, customer_id AS subject_id, prompt FROM ({customer_prompts})
  UNION ALL SELECT 'product', product_id, prompt FROM ({product_prompts})
), latest AS (
  SELECT a.subject_type, a.subject_id, a.prompt, r.status AS last_status, r.generated_at AS last_generated_at
  FROM asked a JOIN model_replies r USING (subject_type, subject_id)
  QUALIFY row_number() OVER (PARTITION BY a.subject_type, a.subject_id ORDER BY r.generated_at DESC NULLS LAST, r.reply_id DESC) = 1
)
FROM latest WHERE CASE subject_type WHEN 'customer' THEN last_status <> '' ELSE last_status IS DISTINCT FROM '' END
