-- Merged rows and runs of January 2025 by table.
WITH ops AS (SELECT * FROM ({job_history}) WHERE run_date BETWEEN DATE '2025-01-02' AND DATE '2025-01-31')
SELECT entity, coalesce(sum(rows_merged), 0) AS rows_merged, count(*) AS runs FROM ops GROUP BY entity
