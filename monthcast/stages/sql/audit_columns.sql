-- uses: month_forecast
SELECT DATE '2024-11-14' AS upload_date, TIMESTAMP '2024-11-14 12:00:00' AS updated_at, * FROM month_forecast
