-- The actual revenue and the run-rate baseline on the days that the learned forecast is tested on.
-- uses: campaign_days, past_schedules
WITH days AS (
    SELECT *, unnest((
        SELECT list(DISTINCT campaign_id) FROM campaign_days
        WHERE campaign_id IS NOT NULL AND day_date BETWEEN DATE '2024-10-07' AND DATE '2024-10-13'
    )) AS campaign_id
    FROM past_schedules WHERE anchor_day = DATE '2024-10-13' AND ahead > 0
)
SELECT d.campaign_id, d.day_date, coalesce(booked.revenue, 0) AS actual,
    coalesce(copied.revenue, 0) * factor AS baseline
FROM days d LEFT JOIN campaign_days booked USING (campaign_id, day_date)
LEFT JOIN campaign_days copied ON copied.campaign_id = d.campaign_id AND copied.day_date = source_day
