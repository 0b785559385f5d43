-- Runs of each day of January 2025 by status.
WITH ops AS (SELECT * FROM ({job_history}) WHERE run_date BETWEEN DATE '2025-01-02' AND DATE '2025-01-31')
SELECT run_date, status, count(*) AS runs FROM ops GROUP BY ALL
