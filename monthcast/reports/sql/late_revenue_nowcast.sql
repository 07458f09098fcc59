-- What the recent days should total, from how the settled days filled up.
-- uses: covered_facts
WITH aged AS (SELECT *, unnest(range(1, 33))::INT AS age_days FROM covered_facts), loaded AS (
    SELECT vertical, day_date, age_days,
        sum(if(loaded_at <= day_date + age_days + INTERVAL 12 HOURS, revenue, 0))::DECIMAL(28, 2) AS loaded_revenue
    FROM aged GROUP BY ALL
), settled AS (
    SELECT vertical, age_days, sum(loaded_revenue) AS by_then,
        arg_max(sum(loaded_revenue), age_days) OVER (PARTITION BY vertical) AS in_the_end
    FROM loaded WHERE day_date < DATE '2024-10-13' GROUP BY 1, 2
)
SELECT vertical, day_date, age_days, loaded_revenue,
    if(by_then > 0 AND in_the_end > 0, by_then / in_the_end, NULL) AS loaded_share,
    loaded_revenue / coalesce(loaded_share, 1) AS expected_revenue
FROM loaded LEFT JOIN settled USING (vertical, age_days) WHERE day_date + age_days = DATE '2024-11-14'
