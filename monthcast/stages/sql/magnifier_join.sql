-- uses: weekday_projection
SELECT p.day_date, mapped_from, vertical, media_channel, 1 / coalesce(h, 1) AS magnifier
FROM weekday_projection p LEFT JOIN holiday_modifiers m ON m.day_date = mapped_from
