-- Each campaign's runs of days without facts.
-- uses: campaign_days
WITH gaps AS (
    SELECT campaign_id, day_date + 1 AS gap_start,
        lead(day_date, 1, DATE '2024-11-14') OVER (PARTITION BY campaign_id ORDER BY day_date) - 1 AS gap_end
    FROM campaign_days WHERE campaign_id IS NOT NULL AND day_date < DATE '2024-11-14'
)
SELECT *, (gap_end - gap_start + 1)::INT AS n_days, gap_end = DATE '2024-11-13' AS still_open,
    len([n FOR n IN range(17) IF DATE '2024-11-07' + (n % 7)::INT BETWEEN gap_start AND gap_end])::INT
        AS lost_forecast_days
FROM gaps WHERE gap_start <= gap_end
