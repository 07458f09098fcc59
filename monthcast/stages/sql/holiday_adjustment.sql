-- uses: month_forecast
SELECT day_date, f.mapped_from, f.record_type, anchor_day, vertical, media_channel, COLUMNS('_(cost|revenue)$'),
    softener, if(vertical IS NULL, 1, s.magnifier) AS magnifier,
    if(vertical IS NULL, softener, factor) AS holiday_factor
FROM month_forecast f JOIN month_schedule s USING (day_date)
