-- Published forecasts against the facts, per upload and vertical.
-- uses: published_revenue, series_history
WITH forecasts AS (
    SELECT upload_date, day_date, vertical, media_channel, sum(revenue) AS revenue
    FROM published_revenue WHERE record_type = 'Forecast' AND day_date < DATE '2024-11-14' GROUP BY ALL
), actuals AS (
    SELECT * FROM series_history JOIN (SELECT DISTINCT upload_date, day_date FROM forecasts) USING (day_date)
)
SELECT upload_date, vertical, count(*) AS n_cases, count(*) - count(f.revenue) AS n_unforecast,
    coalesce(sum(f.revenue), 0)::DECIMAL(28, 2) AS forecast_revenue,
    coalesce(sum(a.revenue), 0)::DECIMAL(28, 2) AS actual_revenue,
    sum(abs(coalesce(f.revenue, 0) - coalesce(a.revenue, 0)))::DECIMAL(28, 2) AS abs_error,
    if(actual_revenue > 0, abs_error / actual_revenue, NULL) AS error_share
FROM forecasts f FULL JOIN actuals a USING (upload_date, day_date, vertical, media_channel) GROUP BY 1, 2
