-- The 50 newest runs of the last week of January 2025.
WITH ops AS (SELECT * FROM ({job_history}) WHERE run_date BETWEEN DATE '2025-01-02' AND DATE '2025-01-31')

SELECT row_number() OVER (ORDER BY started_at DESC, run_id) AS rank, run_id, run_ts, entity, status, rows_merged, rows_inserted, rows_updated, duration_secs, error_message
FROM ops WHERE run_date >= DATE '2025-02-01' - 7 QUALIFY rank <= 50
