-- uses: daily_extract
SELECT * EXCLUDE (dow), day_date = max(day_date) OVER () AS is_anchor
FROM daily_extract QUALIFY (max(day_date) OVER () - day_date) % 7 = 0
