-- The snapshot history once the run with the latest clock has replaced its date.
-- uses: month_forecast
SELECT * FROM forecast_snapshots WHERE upload_date <> DATE '2024-11-14'
UNION ALL BY NAME
SELECT DATE '2024-11-14' AS upload_date, TIMESTAMP '2024-11-14 12:00:00' AS updated_at, * FROM month_forecast
