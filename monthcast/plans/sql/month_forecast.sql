-- The month's actuals, and the last week repeated to month end with holiday factors.
-- uses: month_schedule
SELECT
    s.day_date, if(e.day_date IS NULL, NULL, mapped_from) AS mapped_from, record_type, vertical, media_channel,
    coalesce(COLUMNS('_(cost|revenue)$')::DOUBLE * factor, 0)
FROM month_schedule s LEFT JOIN daily_extract e ON e.day_date = source_day
WHERE e.day_date IS NOT NULL OR record_type = 'Forecast'
