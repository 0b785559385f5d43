-- Age of each entity's last success at 2025-02-01, against a limit of 26 hours.
WITH done AS (SELECT entity, max(completed_at) FILTER (status = 'COMPLETED') AS last_success_at FROM ({job_history}) GROUP BY entity),
aged AS (SELECT *, (epoch_us(TIMESTAMP '2025-02-01') - epoch_us(last_success_at)) / 3.6e9 AS age_hours FROM done)
SELECT entity, last_success_at, age_hours, coalesce(age_hours > 26, true) AS breached FROM aged
