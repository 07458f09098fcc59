-- uses: weekday_totals
SELECT DISTINCT day_date FROM weekday_totals WHERE is_holiday AND day_date < anchor_day
