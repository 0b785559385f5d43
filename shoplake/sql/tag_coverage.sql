-- Share of registered columns per layer carrying a policy tag.
WITH cols AS (
  SELECT layer, table_name, column_name, bool_or(policy_tag IS NOT NULL) AS tagged
  FROM column_registry GROUP BY ALL
)
SELECT layer, CAST(count(*) AS BIGINT) AS columns, CAST(count_if(tagged) AS BIGINT) AS tagged,
  CAST(count_if(tagged) AS DOUBLE) / count(*) AS coverage
FROM cols GROUP BY layer
