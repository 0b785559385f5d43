-- Mean run time of each day of January 2025 against a limit of 120 seconds.
WITH ops AS (SELECT * FROM ({job_history}) WHERE run_date BETWEEN DATE '2025-01-02' AND DATE '2025-01-31')

SELECT run_date, avg(duration_secs) AS avg_duration_secs, count(*) AS runs, coalesce(avg(duration_secs) > 120, false) AS over_limit FROM ops GROUP BY run_date
