-- The exact numbers of campaigns per day, week and month so far.
-- uses: covered_facts
WITH present AS (SELECT DISTINCT vertical, day_date AS seen_day, campaign_id FROM covered_facts)
SELECT day_date, vertical, n_rows,
    count(DISTINCT campaign_id) FILTER (seen_day = day_date) AS campaigns_day,
    count(DISTINCT campaign_id) FILTER (seen_day >= day_date - 6) AS campaigns_week,
    count(DISTINCT campaign_id) FILTER (seen_day >= date_trunc('month', day_date)) AS campaigns_month
FROM (SELECT day_date, vertical, count(*) AS n_rows FROM covered_facts GROUP BY ALL) JOIN present USING (vertical)
WHERE day_date < DATE '2024-11-14' AND seen_day BETWEEN day_date - 30 AND day_date GROUP BY ALL
