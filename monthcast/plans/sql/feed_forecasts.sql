-- Each feed's rows, projected to the end of its own month.
-- uses: feed_history_sufficiency, holiday_modifiers
WITH days AS (
    SELECT feed_id, ahead, anchor_day + ahead::INT AS day_date,
        day_date - 7 * greatest(ceil(ahead / 7), 0)::INT AS source_day
    FROM (SELECT *, unnest(range(1 - days_elapsed, days_left + 1)) AS ahead FROM feed_history_sufficiency)
)
SELECT d.feed_id, d.day_date, if(ahead > 0, f.day_date, NULL) AS mapped_from,
    if(ahead > 0, 'Forecast', 'Actual') AS record_type, vertical, media_channel,
    coalesce(COLUMNS('_(cost|revenue)$')::DOUBLE * coalesce(own.h, 1) / coalesce(copied.h, 1), 0)
FROM days d
LEFT JOIN feed_ingest f ON f.feed_id = d.feed_id AND f.day_date = source_day
LEFT JOIN holiday_modifiers own ON own.day_date = d.day_date AND ahead >= 0
LEFT JOIN holiday_modifiers copied ON copied.day_date = source_day AND ahead > 0
WHERE f.day_date IS NOT NULL OR ahead > 0
