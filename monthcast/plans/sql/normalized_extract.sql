-- The extract with one row per measure, net of holidays.
-- uses: daily_extract, holiday_modifiers
SELECT
    day_date, vertical, media_channel, measure_name, amount::DOUBLE / coalesce(h, 1) AS normal,
    h IS NOT NULL AS is_holiday, max(day_date) OVER () AS anchor_day
FROM (UNPIVOT daily_extract ON COLUMNS('_(cost|revenue)$') INTO NAME measure_name VALUE amount)
LEFT JOIN holiday_modifiers USING (day_date)
