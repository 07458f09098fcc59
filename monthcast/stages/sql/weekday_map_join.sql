-- uses: weekday_projection
SELECT * EXCLUDE (record_type, anchor_day) FROM weekday_projection WHERE day_date > anchor_day
