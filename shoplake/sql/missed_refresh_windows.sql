-- Days from November 2024 to January 2025 on which a workflow had no success.
WITH days AS (SELECT unnest(generate_series(TIMESTAMP '2024-11-01', TIMESTAMP '2025-01-31', INTERVAL 1 DAY)) AS window_start),
workflows AS (SELECT DISTINCT workflow FROM warehouse_jobs WHERE workflow IS NOT NULL)
SELECT workflow, window_start, window_start + INTERVAL 1 DAY AS window_end FROM workflows, days
WHERE NOT EXISTS (FROM warehouse_jobs j WHERE j.workflow = workflows.workflow AND j.state = 'DONE' AND j.error_result IS NULL
  AND j.end_time >= window_start AND j.end_time < window_start + INTERVAL 1 DAY)
