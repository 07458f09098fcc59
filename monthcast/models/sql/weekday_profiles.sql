-- The weekday means of each well-observed campaign as shares of their sum, Monday first.
-- uses: campaign_days, holiday_modifiers
WITH means AS (
    SELECT campaign_id, isodow(day_date) AS weekday, avg(revenue / coalesce(h, 1)) AS mean
    FROM campaign_days LEFT JOIN holiday_modifiers USING (day_date)
    WHERE campaign_id IS NOT NULL AND day_date < DATE '2024-11-14' GROUP BY ALL HAVING count(*) >= 4 AND mean > 0
)
SELECT campaign_id, list(part ORDER BY weekday) AS shares
FROM (SELECT *, mean / sum(mean) OVER (PARTITION BY campaign_id) AS part FROM means) GROUP BY ALL HAVING count(*) = 7
