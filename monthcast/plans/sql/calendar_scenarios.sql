-- Each series' month under each calendar file, and under none.
-- uses: calendar_file_load, month_schedule
WITH modifiers AS (
    SELECT file_name AS scenario, day_date, min(softener) AS h
    FROM calendar_file_load WHERE status IN ('OK', 'DUPLICATE') GROUP BY ALL
), days AS (
    SELECT *, unnest(list_append((SELECT list(DISTINCT scenario) FROM modifiers), '(none)')) AS scenario
    FROM month_schedule
), factors AS (
    SELECT d.scenario, source_day, record_type, coalesce(own.h, 1) / coalesce(copied.h, 1) AS factor
    FROM days d
    LEFT JOIN modifiers own ON own.scenario = d.scenario AND own.day_date = d.day_date AND d.day_date >= anchor_day
    LEFT JOIN modifiers copied ON copied.scenario = d.scenario AND copied.day_date = mapped_from
)
SELECT scenario, vertical, media_channel, sum(revenue * factor) AS month_revenue, sum(cost * factor) AS month_cost,
    count(*) FILTER (record_type = 'Forecast' AND factor <> 1)::INT AS n_adjusted
FROM factors JOIN series_history ON day_date = source_day AND day_date >= DATE '2024-10-13' GROUP BY ALL
