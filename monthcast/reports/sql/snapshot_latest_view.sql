-- The last write of each day and series in the newest upload of its month.
SELECT DISTINCT * FROM (
    SELECT * FROM forecast_snapshots QUALIFY upload_date = max(upload_date) OVER (PARTITION BY last_day(day_date))
) QUALIFY updated_at = max(updated_at) OVER (PARTITION BY day_date, vertical, media_channel)
