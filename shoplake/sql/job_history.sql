-- Write jobs of the pipeline account in the 90 days before 2025-02-01.
SELECT CAST(start_time AS DATE) AS run_date, strftime(start_time, '%Y-%m-%dT%H:%M') AS run_ts, coalesce(destination_table.table_id, statement_type) AS entity,
  CASE WHEN error_result IS NOT NULL THEN 'ERROR' WHEN state = 'DONE' THEN 'COMPLETED' ELSE state END AS status, CAST(NULL AS VARCHAR) AS source_file,
  CASE WHEN statement_type = 'MERGE' THEN total_rows_affected ELSE 0 END AS rows_merged,
  CASE WHEN statement_type = 'INSERT' THEN total_rows_affected ELSE 0 END AS rows_inserted,
  CASE WHEN statement_type = 'UPDATE' THEN total_rows_affected ELSE 0 END AS rows_updated,
  error_result.message AS error_message, (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS duration_secs,
  job_id AS run_id, start_time AS started_at, end_time AS completed_at
FROM warehouse_jobs
WHERE user_email = 'etl-runner@warehouse.example.invalid' AND start_time >= TIMESTAMP '2025-02-01' - INTERVAL 90 DAY
  AND destination_table.dataset_id IS NOT NULL AND statement_type NOT IN ('SELECT', 'SCRIPT')
