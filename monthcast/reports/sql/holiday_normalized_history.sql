-- The daily history, net of holidays.
-- uses: series_history, holiday_modifiers
SELECT day_date, vertical, media_channel, h IS NOT NULL AS is_holiday, 1 / coalesce(h, 1) AS magnifier,
    COLUMNS('_(cost|revenue)$')::DOUBLE / coalesce(h, 1)
FROM series_history LEFT JOIN holiday_modifiers USING (day_date)
