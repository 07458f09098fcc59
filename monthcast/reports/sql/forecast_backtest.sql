-- Each series' projected and actual month revenue from each anchor of the past year.
-- uses: series_history, past_schedules
WITH cases AS (
    SELECT anchor_day, vertical, media_channel,
        sum(if(last_day(day_date) = last_day(anchor_day), revenue, 0))::DECIMAL(28, 2) AS actual
    FROM (SELECT DISTINCT anchor_day FROM past_schedules) JOIN series_history
        ON day_date BETWEEN least(date_trunc('month', anchor_day)::DATE, anchor_day - 6) AND last_day(anchor_day)
    GROUP BY ALL
), projections AS (
    SELECT anchor_day, vertical, media_channel, sum(revenue * factor) AS total
    FROM past_schedules JOIN series_history e ON e.day_date = source_day GROUP BY ALL
)
SELECT anchor_day, vertical, media_channel, (last_day(anchor_day) - anchor_day)::INT AS days_left,
    coalesce(total, 0) AS projected, actual, projected / nullif(actual, 0) AS ratio
FROM cases LEFT JOIN projections USING (anchor_day, vertical, media_channel)
