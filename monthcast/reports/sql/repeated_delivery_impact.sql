-- Each series' projected month revenue with and without the extract's second deliveries.
-- uses: month_schedule
WITH deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at) > 1 AS is_extra
    FROM covered_facts WHERE day_date BETWEEN DATE '2024-10-13' AND DATE '2024-11-13'
)
SELECT vertical, media_channel, count(*) FILTER (is_extra) AS n_extra, sum(revenue * weight) AS projected,
    sum(if(is_extra, 0, revenue) * weight) AS deduplicated, sum(if(is_extra, revenue, 0) * weight) AS inflation
FROM deliveries JOIN (SELECT source_day, sum(factor) AS weight FROM month_schedule GROUP BY ALL)
    ON day_date = source_day
GROUP BY ALL HAVING n_extra > 0
