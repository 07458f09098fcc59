-- For each anchor of the past year, the days of its month with their source days and holiday factors.
-- uses: holiday_modifiers
WITH days AS (
    SELECT *, anchor_day + ahead AS day_date, day_date - 7 * greatest(ceil(ahead / 7), 0)::INT AS source_day
    FROM (SELECT DATE '2023-11-01' + range::INT AS anchor_day, unnest(range(-30, 31))::INT AS ahead FROM range(366))
    WHERE last_day(day_date) = last_day(anchor_day)
)
SELECT d.*, coalesce(own.h, 1) / coalesce(copied.h, 1) AS factor,
    coalesce(own.h, 1) <> 1 OR coalesce(copied.h, 1) <> 1 AS holiday_involved
FROM days d
LEFT JOIN holiday_modifiers own ON own.day_date = d.day_date AND ahead >= 0
LEFT JOIN holiday_modifiers copied ON copied.day_date = source_day AND ahead > 0
