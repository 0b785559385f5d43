-- New customers of each month of 2024 against the best month so far.
WITH cco AS (SELECT * FROM ({rpt_cco_dashboard}) WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
, months AS (SELECT year_month, count(DISTINCT CASE WHEN customer_type = 'New' THEN customer_id END) AS new_customers FROM cco GROUP BY year_month),
peaks AS (SELECT *, max(new_customers) OVER (ORDER BY year_month) AS running_peak FROM months)
SELECT *, new_customers - running_peak AS change_from_peak, (new_customers - running_peak) / nullif(running_peak, 0) AS pct_from_peak FROM peaks
