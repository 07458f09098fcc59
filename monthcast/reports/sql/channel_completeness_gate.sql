-- The completeness gate of each channel.
-- uses: normalized_extract
WITH totals AS (
    SELECT media_channel, measure_name, anchor_day, anchor_day - day_date AS age, sum(normal) AS total
    FROM normalized_extract GROUP BY ALL
), anchored AS (
    SELECT *, min(total) FILTER (age = 0) OVER (PARTITION BY media_channel, measure_name) AS newest FROM totals
)
SELECT media_channel, measure_name, anchor_day, coalesce(newest, 0) AS anchor_total,
    min(total) FILTER (age IN (7, 14, 21, 28) AND round(total, 6) > greatest(round(newest, 6), 0)) AS baseline,
    (baseline - anchor_total) / baseline AS shortfall,
    CASE WHEN baseline IS NULL THEN 'PASS' WHEN newest IS NULL THEN 'MISSING'
        WHEN round(shortfall, 9) >= 0.6 THEN 'FAIL' WHEN round(shortfall, 9) >= 0.4 THEN 'WARN'
        ELSE 'PASS' END AS status
FROM anchored GROUP BY media_channel, measure_name, anchor_day, newest
