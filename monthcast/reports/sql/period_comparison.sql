-- Each series' projected revenue beside earlier months.
-- uses: series_forecast
WITH dated AS (
    SELECT *, date_diff('month', day_date, anchor_day) AS months_back
    FROM (SELECT *, (SELECT max(day_date) FROM daily_extract) AS anchor_day FROM series_history)
), booked AS (
    SELECT vertical, media_channel, bool_or(months_back IN (1, 12)) AS has_past,
        sum(if(months_back = 0, revenue, 0))::DECIMAL(28, 2) AS month_to_date,
        sum(if(months_back = 1, revenue, 0))::DECIMAL(28, 2) AS prior_month,
        sum(if(months_back = 1 AND day(day_date) <= day(anchor_day), revenue, 0))::DECIMAL(28, 2)
            AS prior_month_to_date,
        sum(if(months_back = 12, revenue, 0))::DECIMAL(28, 2) AS prior_year_month
    FROM dated GROUP BY ALL
), forecast AS (SELECT vertical, media_channel, sum(revenue) AS total FROM series_forecast GROUP BY ALL)
SELECT vertical, media_channel, coalesce(total, 0) AS projected,
    month_to_date, prior_month, prior_month_to_date, prior_year_month,
    if(prior_month > 0, projected / prior_month, NULL) AS vs_prior_month,
    if(prior_year_month > 0, projected / prior_year_month, NULL) AS vs_prior_year
FROM booked LEFT JOIN forecast USING (vertical, media_channel) WHERE has_past OR total IS NOT NULL
