-- uses: weekday_projection
SELECT day_date, mapped_from, vertical, media_channel, coalesce(h, 1) AS softener
FROM weekday_projection LEFT JOIN holiday_modifiers USING (day_date)
