-- uses: daily_extract, holiday_modifiers
SELECT day_date, vertical, media_channel, COLUMNS('_(cost|revenue)$')::DOUBLE / coalesce(h, 1),
    coalesce(h, 1) AS modifier, h IS NOT NULL AS is_holiday
FROM daily_extract LEFT JOIN holiday_modifiers USING (day_date)
