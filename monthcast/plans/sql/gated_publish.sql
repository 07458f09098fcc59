-- The run's snapshot, unless a check blocks.
-- uses: run_findings, month_forecast
SELECT DATE '2024-11-14' AS upload_date, TIMESTAMP '2024-11-14 12:00:00' AS updated_at, * FROM month_forecast
WHERE 'ERROR' NOT IN (SELECT severity FROM run_findings)
