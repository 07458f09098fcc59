-- The faults of each upload.
WITH anchored AS (
    SELECT *, max(day_date) FILTER (record_type = 'Actual') OVER (PARTITION BY upload_date) AS anchor_day,
        record_type = 'Forecast' AND mapped_from IS NULL AND vertical IS NULL AND media_channel IS NULL AS placeholder
    FROM forecast_snapshots
)
SELECT upload_date, anchor_day, count(*) AS n_rows, count(DISTINCT updated_at) AS n_write_times,
    n_rows - count(DISTINCT (day_date, vertical, media_channel)) AS n_repeated,
    count(*) FILTER (placeholder) AS n_placeholders,
    n_rows - count(*) FILTER (
        record_type = 'Actual' AND mapped_from IS NULL
        OR record_type = 'Forecast' AND day_date BETWEEN anchor_day + 1 AND last_day(anchor_day)
            AND (placeholder OR anchor_day - mapped_from BETWEEN 0 AND 6 AND isodow(mapped_from) = isodow(day_date))
    ) AS n_unsound,
    day(last_day(anchor_day)) - count(DISTINCT day_date) FILTER (last_day(day_date) = last_day(anchor_day))
        AS n_missing_days,
    coalesce(n_write_times = 1 AND n_repeated = 0 AND n_unsound = 0 AND n_missing_days = 0, false) AS passed
FROM anchored GROUP BY 1, 2
