-- The completeness gate of each feed.
-- uses: feed_history_sufficiency, holiday_modifiers
WITH sums AS (
    SELECT feed_id, day_date, coalesce(sum(COLUMNS('_(cost|revenue)$')), 0) FROM feed_ingest GROUP BY ALL
), totals AS (
    SELECT feed_id, measure_name, day_date, amount::DOUBLE / coalesce(h, 1) AS total
    FROM (UNPIVOT sums ON COLUMNS('_(cost|revenue)$') INTO NAME measure_name VALUE amount)
    LEFT JOIN holiday_modifiers USING (day_date)
)
SELECT f.feed_id, a.measure_name, anchor_day, a.total AS anchor_total,
    min(c.total) FILTER (round(c.total, 6) > round(a.total, 6)) AS baseline,
    abs((baseline - a.total) / nullif(baseline, 0)) AS shortfall,
    CASE WHEN count(c.day_date) = 0 THEN 'NO_BASELINE' WHEN baseline IS NULL THEN 'PASS'
        WHEN baseline = 0 OR round(shortfall, 9) >= 0.6 THEN 'FAIL'
        WHEN round(shortfall, 9) >= 0.4 THEN 'WARN' ELSE 'PASS' END AS status
FROM feed_history_sufficiency f JOIN totals a ON a.feed_id = f.feed_id AND a.day_date = anchor_day
LEFT JOIN totals c ON c.feed_id = f.feed_id AND c.measure_name = a.measure_name
    AND c.day_date < anchor_day AND isodow(c.day_date) = isodow(anchor_day)
GROUP BY 1, 2, 3, 4
