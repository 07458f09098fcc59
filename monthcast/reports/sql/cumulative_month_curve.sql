-- Each series' running revenue and cost on every day of the month.
-- uses: series_forecast
WITH grid AS (
    SELECT *, unnest((SELECT list(day_date) FROM month_schedule)) AS day_date
    FROM (SELECT DISTINCT vertical, media_channel FROM series_forecast)
)
SELECT vertical, media_channel, day_date, s.record_type, coalesce(f.revenue, 0) AS revenue,
    sum(coalesce(f.revenue, 0)) OVER so_far AS running_revenue, sum(coalesce(cost, 0)) OVER so_far AS running_cost
FROM grid JOIN month_schedule s USING (day_date) LEFT JOIN series_forecast f USING (vertical, media_channel, day_date)
WINDOW so_far AS (PARTITION BY vertical, media_channel ORDER BY day_date)
