-- The snapshot that each start would write, whether or not it may.
-- uses: run_extracts, holiday_modifiers
WITH days AS (
    SELECT run_ts, ahead, anchor_day + ahead::INT AS day_date,
        day_date - 7 * greatest(ceil(ahead / 7), 0)::INT AS source_day
    FROM (SELECT run_ts, max(day_date) AS anchor_day, unnest(range(-30, 31)) AS ahead FROM run_extracts GROUP BY 1)
    WHERE last_day(day_date) = last_day(anchor_day)
)
SELECT
    d.run_ts::DATE AS upload_date, d.run_ts AS updated_at, d.day_date,
    if(ahead > 0, e.day_date, NULL) AS mapped_from, if(ahead > 0, 'Forecast', 'Actual') AS record_type,
    vertical, media_channel,
    coalesce(COLUMNS('_(cost|revenue)$')::DOUBLE * coalesce(own.h, 1) / coalesce(copied.h, 1), 0)
FROM days d
LEFT JOIN run_extracts e ON e.run_ts = d.run_ts AND e.day_date = source_day
LEFT JOIN holiday_modifiers own ON own.day_date = d.day_date AND ahead >= 0
LEFT JOIN holiday_modifiers copied ON copied.day_date = source_day AND ahead > 0
WHERE e.day_date IS NOT NULL OR ahead > 0
