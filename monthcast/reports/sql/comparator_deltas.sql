-- Each series on each comparator day against the anchor.
-- uses: completeness_gate
WITH baselines AS (
    SELECT measure_name, max(day_date) AS baseline_day
    FROM weekday_totals JOIN completeness_gate USING (measure_name)
    WHERE round(total, 6) = round(baseline, 6) GROUP BY ALL
)
SELECT c.day_date AS comparator_day, vertical, media_channel, measure_name,
    sum(if(e.day_date = c.day_date, normal, 0)) AS comparator_amount,
    sum(if(e.day_date = c.anchor_day, normal, 0)) AS anchor_amount,
    round(comparator_amount - anchor_amount, 6) AS delta, c.is_holiday,
    c.day_date IS NOT DISTINCT FROM baseline_day AS is_baseline
FROM weekday_totals c JOIN normalized_extract e USING (measure_name) LEFT JOIN baselines USING (measure_name)
WHERE c.day_date < c.anchor_day AND e.day_date IN (c.day_date, c.anchor_day)
GROUP BY c.day_date, vertical, media_channel, measure_name, c.is_holiday, baseline_day
