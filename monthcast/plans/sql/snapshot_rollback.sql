-- The snapshot history with today's rolled back to yesterday's, and one date withdrawn.
SELECT * FROM forecast_snapshots WHERE upload_date NOT IN (DATE '2024-11-14', DATE '2024-11-05')
UNION ALL
SELECT * REPLACE (DATE '2024-11-14' AS upload_date, TIMESTAMP '2024-11-14 12:00:00' AS updated_at)
FROM forecast_snapshots WHERE upload_date = DATE '2024-11-13'
