-- The days of the source week that lie far from their weekday's median.
-- uses: campaign_days, holiday_modifiers
WITH normal AS (
    SELECT campaign_id, day_date, revenue / coalesce(h, 1) AS y
    FROM campaign_days LEFT JOIN holiday_modifiers USING (day_date)
)
SELECT d.campaign_id, d.day_date, count(*)::INT AS n_history, d.y AS normalized_revenue,
    median(past.y) AS usual, mad(past.y) AS spread, ((DATE '2024-11-30' - d.day_date) // 7)::INT AS n_copies
FROM normal d JOIN normal past ON past.campaign_id = d.campaign_id AND isodow(past.day_date) = isodow(d.day_date)
    AND d.day_date - past.day_date BETWEEN 7 AND 56
WHERE d.day_date BETWEEN DATE '2024-11-07' AND DATE '2024-11-13'
GROUP BY d.campaign_id, d.day_date, d.y
HAVING n_history >= 4 AND round(abs(d.y - usual), 6) > round(greatest(5 * spread, abs(usual) / 2), 6)
