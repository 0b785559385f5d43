-- The two texts of each model reply, read from the JSON object within it, or what stands in for them.
WITH spans AS (SELECT *, regexp_extract(raw_text, '(?s)\{.*\}') AS span FROM model_replies),
objects AS (SELECT *, CASE WHEN json_valid(span) THEN span::JSON END AS reply FROM spans),
fields AS (
  SELECT *,
    CASE WHEN subject_type = 'customer' THEN nullif(CASE WHEN json_type(reply, '$.persona') = 'VARCHAR' THEN reply ->> '$.persona' END, '')
         WHEN json_type(reply, '$.cross_sell') = 'VARCHAR' THEN reply ->> '$.cross_sell' END AS first,
    CASE WHEN subject_type = 'customer' THEN nullif(CASE WHEN json_type(reply, '$.strategy') = 'VARCHAR' THEN reply ->> '$.strategy' END, '')
         WHEN json_type(reply, '$.upsell') = 'VARCHAR' THEN reply ->> '$.upsell' END AS second
  FROM objects
)
SELECT reply_id, subject_type, subject_id,
  coalesce(first, CASE subject_type WHEN 'customer' THEN 'Valued customer' ELSE 'No cross-sell strategy' END) AS field_1,
  coalesce(second, CASE subject_type WHEN 'customer' THEN 'Monitor engagement' ELSE 'Basic upsell' END) AS field_2,
  reply IS NOT NULL AS parsed, first IS NULL OR second IS NULL AS used_fallback
FROM fields
