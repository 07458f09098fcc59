-- uses: daily_extract
SELECT * EXCLUDE (dow) FROM daily_extract QUALIFY last_day(day_date) = last_day(max(day_date) OVER ())
