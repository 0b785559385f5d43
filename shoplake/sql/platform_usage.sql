-- Daily job volume, AI-function share and mean run time over the 30 days before 2025-02-01.
SELECT CAST(creation_time AS DATE) AS usage_date, CAST(count(*) AS BIGINT) AS queries,
  CAST(count_if(coalesce(contains(query, 'ai.'), false)) AS BIGINT) AS ai_queries,
  CAST(count_if(coalesce(contains(query, 'ai.'), false)) AS DOUBLE) / count(*) AS ai_share,
  avg(CASE WHEN end_time IS NOT NULL THEN epoch_us(end_time) - epoch_us(start_time) END) / 1e6 AS mean_runtime_secs
FROM warehouse_jobs
WHERE CAST(creation_time AS DATE) BETWEEN DATE '2025-02-01' - 30 AND DATE '2025-02-01' - 1
GROUP BY 1
