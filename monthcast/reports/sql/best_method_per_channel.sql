-- The method with the least past error per channel, and what it predicts now.
-- uses: channel_days
WITH targets AS (
    SELECT anchor_day, anchor_day + unnest(range(1, last_day(anchor_day) - anchor_day + 1))::INT AS target_day
    FROM (SELECT (DATE '2023-11-13' + to_months(range))::DATE AS anchor_day FROM range(13))
), predictions AS (
    SELECT media_channel, anchor_day, sum(if(day_date = target_day, revenue, 0))::DOUBLE AS actual,
        sum(if(anchor_day - day_date BETWEEN 0 AND 6 AND isodow(day_date) = isodow(target_day), revenue, 0))::DOUBLE
            AS last_week,
        sum(if(anchor_day - day_date BETWEEN 0 AND 27 AND isodow(day_date) = isodow(target_day), revenue, 0)) / 4
            AS four_weeks,
        sum(if(anchor_day - day_date BETWEEN 0 AND 12, revenue, 0)) / 13 AS daily_average
    FROM channel_days LEFT JOIN targets ON day_date BETWEEN anchor_day - 27 AND target_day GROUP BY ALL
), scores AS (
    SELECT media_channel, best_method,
        sum(if(anchor_day < DATE '2024-11-13', abs(predicted - actual), 0)) AS total_error,
        sum(if(anchor_day = DATE '2024-11-13', predicted, 0)) AS rest_of_month
    FROM (UNPIVOT predictions ON last_week, four_weeks, daily_average INTO NAME best_method VALUE predicted)
    GROUP BY ALL
)
SELECT * FROM scores
QUALIFY 1 = row_number() OVER (
    PARTITION BY media_channel
    ORDER BY round(total_error, 6), list_position(['last_week', 'four_weeks', 'daily_average'], best_method)
)
