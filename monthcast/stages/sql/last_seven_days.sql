-- uses: daily_extract
SELECT * EXCLUDE (dow) FROM daily_extract QUALIFY day_date >= max(day_date) OVER () - 6
