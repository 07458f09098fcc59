-- Each day of the anchor's month, the day that supplies its figures, and its holiday factors.
-- uses: daily_extract, holiday_modifiers
WITH days AS (
    SELECT anchor_day, anchor_day + ahead::INT AS day_date, ahead,
        day_date - 7 * greatest(ceil(ahead / 7), 0)::INT AS source_day
    FROM (SELECT max(day_date) AS anchor_day, unnest(range(-30, 31)) AS ahead FROM daily_extract)
)
SELECT
    anchor_day, d.day_date, source_day, if(ahead > 0, source_day, NULL) AS mapped_from,
    if(ahead > 0, 'Forecast', 'Actual') AS record_type,
    coalesce(own.h, 1) AS softener, if(ahead > 0, 1 / coalesce(copied.h, 1), 1) AS magnifier,
    if(ahead >= 0, softener * magnifier, 1) AS factor
FROM days d
LEFT JOIN holiday_modifiers own ON own.day_date = d.day_date
LEFT JOIN holiday_modifiers copied ON copied.day_date = source_day
WHERE last_day(d.day_date) = last_day(anchor_day)
