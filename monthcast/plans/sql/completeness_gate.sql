-- The anchor's total against the nearest comparator above it.
-- uses: weekday_totals
SELECT *, abs((baseline - anchor_total) / nullif(baseline, 0)) AS shortfall,
    CASE WHEN n_comparators = 0 THEN 'NO_BASELINE' WHEN baseline IS NULL THEN 'PASS'
        WHEN baseline = 0 OR round(shortfall, 9) >= 0.6 THEN 'FAIL'
        WHEN round(shortfall, 9) >= 0.4 THEN 'WARN' ELSE 'PASS' END AS status
FROM (
    SELECT a.measure_name, a.anchor_day, count(c.day_date)::INT AS n_comparators, a.total AS anchor_total,
        min(c.total) FILTER (round(c.total, 6) > round(a.total, 6)) AS baseline
    FROM weekday_totals a
    LEFT JOIN weekday_totals c ON c.measure_name = a.measure_name AND c.day_date < a.day_date
    WHERE a.day_date = a.anchor_day GROUP BY ALL
)
