-- uses: daily_extract
SELECT vertical, media_channel, max(day_date) AS anchor_day, count(*)::INT AS distinct_days
FROM daily_extract GROUP BY ALL
