-- uses: weekday_projection
SELECT * EXCLUDE (record_type, anchor_day) FROM weekday_projection WHERE vertical IS NOT NULL
