-- Each campaign's booked and projected sums in each month of the quarter.
-- uses: campaign_days, holiday_modifiers
WITH booked AS (
    SELECT *, max(day_date) OVER () AS anchor_day FROM campaign_days WHERE day_date < DATE '2024-11-14'
), campaigns AS (
    SELECT DISTINCT campaign_id, anchor_day FROM booked
    WHERE day_date >= date_trunc('quarter', anchor_day) OR day_date >= anchor_day - 6
), days AS (
    SELECT campaign_id, ahead, anchor_day + ahead::INT AS day_date,
        day_date - 7 * greatest(ceil(ahead / 7), 0)::INT AS source_day
    FROM (SELECT *, unnest(range(-92, 93)) AS ahead FROM campaigns)
    WHERE date_trunc('quarter', day_date) = date_trunc('quarter', anchor_day)
), figures AS (
    SELECT d.*, revenue, cost, coalesce(own.h, 1) / coalesce(copied.h, 1) AS factor
    FROM days d
    LEFT JOIN booked b ON b.campaign_id IS NOT DISTINCT FROM d.campaign_id AND b.day_date = source_day
    LEFT JOIN holiday_modifiers own ON own.day_date = d.day_date
    LEFT JOIN holiday_modifiers copied ON copied.day_date = source_day
)
SELECT campaign_id, date_trunc('month', day_date)::DATE AS month_start,
    coalesce(sum(revenue) FILTER (ahead <= 0), 0)::DECIMAL(28, 2) AS actual_revenue,
    coalesce(sum(cost) FILTER (ahead <= 0), 0)::DECIMAL(28, 2) AS actual_cost,
    coalesce(sum(revenue * factor) FILTER (ahead > 0), 0) AS forecast_revenue,
    coalesce(sum(cost * factor) FILTER (ahead > 0), 0) AS forecast_cost
FROM figures GROUP BY ALL
