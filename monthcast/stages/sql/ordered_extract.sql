-- uses: daily_extract
SELECT * EXCLUDE (dow) FROM daily_extract ORDER BY vertical, media_channel, day_date
