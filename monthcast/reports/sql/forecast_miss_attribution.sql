-- Each past morning's projection per vertical, and the four causes of its miss.
-- uses: covered_facts, past_schedules
WITH weights AS (
    SELECT anchor_day, source_day AS day_date, sum(factor) AS weight FROM past_schedules GROUP BY ALL
), days AS (
    SELECT anchor_day, day_date FROM past_schedules
    UNION SELECT anchor_day, anchor_day - unnest(range(7))::INT FROM past_schedules WHERE ahead = 0
), campaigns AS (
    SELECT anchor_day, vertical, campaign_id,
        coalesce(sum(revenue * weight), 0) AS with_all,
        coalesce(sum(revenue * weight) FILTER (loaded_at <= anchor_day + INTERVAL 30 HOUR), 0) AS seen,
        sum(if(last_day(day_date) = last_day(anchor_day), revenue, 0)) AS actual,
        bool_or(day_date BETWEEN anchor_day - 6 AND anchor_day) AS in_week, bool_or(day_date > anchor_day) AS later
    FROM days LEFT JOIN weights USING (anchor_day, day_date) JOIN covered_facts USING (day_date) GROUP BY ALL
), causes AS (
    SELECT *, actual - with_all AS miss, CASE WHEN later AND NOT in_week THEN 'started'
        WHEN in_week AND NOT later AND anchor_day < last_day(anchor_day) THEN 'stopped' ELSE 'continuing' END AS cause
    FROM campaigns
)
SELECT anchor_day, vertical, round(sum(seen), 6) AS projected, round(sum(with_all - seen), 6) AS late_facts,
    round(sum(if(cause = 'started', miss, 0)), 6) AS started, round(sum(if(cause = 'stopped', miss, 0)), 6) AS stopped,
    round(sum(if(cause = 'continuing', miss, 0)), 6) AS continuing, sum(actual)::DECIMAL(28, 2) AS actual
FROM causes GROUP BY ALL
