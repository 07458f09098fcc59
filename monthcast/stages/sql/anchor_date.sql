-- uses: daily_extract
SELECT max(day_date) AS anchor_day FROM daily_extract
