-- The factors of each forecast row from the anchor on, and what they did.
-- uses: month_schedule
SELECT s.day_date, mapped_from, vertical, media_channel, softener, magnifier,
    revenue AS revenue_before, cost AS cost_before, revenue * factor AS revenue_after, cost * factor AS cost_after
FROM month_schedule s JOIN series_history e ON e.day_date = source_day AND e.day_date >= DATE '2024-10-13'
WHERE s.day_date >= anchor_day
