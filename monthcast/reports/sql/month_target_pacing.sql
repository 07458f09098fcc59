-- Each vertical's booked and projected month beside its budget.
-- uses: series_forecast
WITH month AS (
    SELECT max(day_date) AS anchor_day, last_day(max(day_date)) AS month_end FROM daily_extract
), budgets AS (
    SELECT regexp_replace(vertical, '^(Auto|Home|Motorcycle|Small Business|Health|Life) Insurance$', 'Insurance, \1')
        AS vertical, sum(amount)::DECIMAL(28, 2) AS budget
    FROM revenue_budgets
    WHERE contains(vertical, 'Insurance') AND last_day(budget_month) = (SELECT month_end FROM month) GROUP BY 1
), bookings AS (
    SELECT vertical, sum(call_revenue + click_revenue + lead_revenue) AS revenue
    FROM daily_extract WHERE last_day(day_date) = (SELECT month_end FROM month) GROUP BY ALL
), projections AS (
    SELECT vertical, sum(revenue) AS whole, sum(revenue) FILTER (record_type = 'Forecast') AS ahead
    FROM series_forecast GROUP BY ALL
)
SELECT vertical, budget, coalesce(revenue, 0)::DECIMAL(28, 2) AS booked, coalesce(whole, 0) AS projected,
    round(projected - budget, 6) AS gap, if(budget > 0, projected / budget, NULL) AS attainment,
    (month_end - anchor_day)::INT AS days_left, coalesce(ahead, 0) / nullif(days_left, 0) AS projected_daily,
    if(booked >= budget, 0, budget - booked)::DOUBLE / nullif(days_left, 0) AS needed_daily,
    CASE WHEN budget IS NULL THEN 'NO_BUDGET' WHEN booked >= budget THEN 'REACHED'
        WHEN gap >= 0 THEN 'ON_TRACK' ELSE 'BEHIND' END AS status
FROM month, budgets FULL JOIN projections USING (vertical) LEFT JOIN bookings USING (vertical)
