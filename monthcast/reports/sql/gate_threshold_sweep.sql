-- Caught, missed and false alarms per measure and threshold, over a year of mornings.
-- uses: covered_facts, holiday_modifiers
WITH totals AS (
    SELECT measure_name, day_date, sum(amount) AS whole,
        sum(if(loaded_at <= day_date + INTERVAL 30 HOURS, amount, 0)) AS seen,
        round(seen::DOUBLE / coalesce(min(h), 1), 6) AS total
    FROM (UNPIVOT covered_facts ON COLUMNS('_(cost|revenue)$') INTO NAME measure_name VALUE amount)
    LEFT JOIN holiday_modifiers USING (day_date) GROUP BY 1, 2
), grid AS (
    SELECT DATE '2023-11-01' + range::INT AS day_date,
        unnest(['call_cost', 'call_revenue', 'click_cost', 'click_revenue', 'lead_cost', 'lead_revenue'])
            AS measure_name
    FROM range(366)
), mornings AS (
    SELECT g.measure_name, g.day_date, coalesce(a.total, 0) AS anchor_total,
        coalesce(a.whole > 0 AND a.seen * 5 < a.whole * 4, false) AS is_partial, min(c.total) AS baseline
    FROM grid g LEFT JOIN totals a USING (measure_name, day_date)
    LEFT JOIN totals c ON c.measure_name = g.measure_name AND g.day_date - c.day_date IN (7, 14, 21, 28)
        AND c.total > greatest(a.total, 0)
    GROUP BY ALL
), alarms AS (
    SELECT *, coalesce(round(100 * (baseline - anchor_total) / baseline, 6) >= threshold_pct, false) AS alarm
    FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_pct FROM mornings)
)
SELECT measure_name, threshold_pct,
    count(*) FILTER (is_partial AND alarm)::INT AS n_caught,
    count(*) FILTER (is_partial AND NOT alarm)::INT AS n_missed,
    count(*) FILTER (NOT is_partial AND alarm)::INT AS n_false_alarms,
    count(*) FILTER (NOT is_partial AND NOT alarm)::INT AS n_quiet
FROM alarms GROUP BY ALL
