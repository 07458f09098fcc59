-- The campaigns' daily errors by days ahead.
-- uses: campaign_days, past_schedules
WITH sides AS (
    SELECT *, unnest([day_date, source_day]) AS fact_day FROM past_schedules WHERE ahead > 0
), cases AS (
    SELECT anchor_day, ahead, holiday_involved, factor, campaign_id,
        sum(if(fact_day = source_day, revenue, 0)) AS copied, sum(if(fact_day = source_day, 0, revenue)) AS booked
    FROM sides JOIN campaign_days c ON c.day_date = fact_day GROUP BY ALL
)
SELECT ahead AS days_ahead, holiday_involved, count(*) AS n_cases, sum(booked)::DECIMAL(28, 2) AS actual,
    sum(copied * factor) AS projected, sum(abs(copied * factor - booked)) AS abs_error,
    sum(abs(copied - booked))::DECIMAL(28, 2) AS abs_error_unadjusted,
    abs_error / nullif(sum(abs(booked)), 0) AS error_share
FROM cases GROUP BY 1, 2
