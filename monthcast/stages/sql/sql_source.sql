-- uses: daily_extract
SELECT day_date AS created_day, * EXCLUDE (day_date, dow) FROM daily_extract
