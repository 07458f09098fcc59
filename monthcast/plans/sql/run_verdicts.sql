-- The checks of each scheduled start on its own extract.
-- uses: run_extracts, holiday_modifiers
WITH sizes AS (
    SELECT run_ts, count(*) AS n_rows, max(day_date) AS anchor_day, count(DISTINCT day_date) AS n_days
    FROM run_extracts GROUP BY ALL
), totals AS (
    SELECT run_ts, measure_name, day_date, sum(amount)::DOUBLE / coalesce(min(h), 1) AS total
    FROM (UNPIVOT run_extracts ON COLUMNS('_(cost|revenue)$') INTO NAME measure_name VALUE amount)
    LEFT JOIN holiday_modifiers USING (day_date) GROUP BY ALL
), baselines AS (
    SELECT s.run_ts, a.measure_name, a.total, count(c.day_date) AS n_comparators,
        min(c.total) FILTER (round(c.total, 6) > round(a.total, 6)) AS baseline
    FROM sizes s JOIN totals a ON a.run_ts = s.run_ts AND a.day_date = anchor_day
    LEFT JOIN totals c ON c.run_ts = s.run_ts AND c.measure_name = a.measure_name
        AND c.day_date < anchor_day AND isodow(c.day_date) = isodow(anchor_day)
    GROUP BY ALL
), grades AS (
    SELECT run_ts, round(abs((baseline - total) / nullif(baseline, 0)), 9) AS shortfall,
        coalesce(n_comparators = 0 OR baseline = 0 OR shortfall >= 0.6, false) AS failed
    FROM baselines
), counted AS (
    SELECT run_id, run_ts, push_to_db, coalesce(n_rows, 0) AS extract_rows, anchor_day, n_days,
        count(*) FILTER (NOT failed AND shortfall >= 0.4)::INT AS n_warned, count(*) FILTER (failed)::INT AS n_failed
    FROM job_runs LEFT JOIN sizes USING (run_ts) LEFT JOIN grades USING (run_ts) GROUP BY ALL
)
SELECT * EXCLUDE (push_to_db, n_days),
    CASE WHEN extract_rows < 2 THEN 'EMPTY' WHEN n_failed > 0 THEN 'INCOMPLETE'
        WHEN n_days < if(day(anchor_day) BETWEEN 2 AND 7, 7, day(anchor_day)) THEN 'INSUFFICIENT'
        WHEN NOT push_to_db THEN 'DRY_RUN' ELSE 'PUBLISHED' END AS verdict
FROM counted
