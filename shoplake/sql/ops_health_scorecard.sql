-- Runs of January 2025, their success and merged rows.
WITH ops AS (SELECT * FROM ({job_history}) WHERE run_date BETWEEN DATE '2025-01-02' AND DATE '2025-01-31')

SELECT count(*) AS runs, count_if(status = 'COMPLETED') / nullif(count(*), 0) AS completed_share, count_if(status = 'ERROR') AS error_count,
  coalesce(sum(rows_merged), 0) AS rows_merged
FROM ops
