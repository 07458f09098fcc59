-- uses: weekday_projection
SELECT day_date, mapped_from, vertical, media_channel, anchor_day, record_type FROM weekday_projection
