-- Projected against control totals, both rounded to tens with ties to even.
-- uses: feed_forecasts
WITH sums AS (
    SELECT true AS is_projected, feed_id, vertical, round(sum(COLUMNS('_(cost|revenue)$')), 4)
    FROM feed_forecasts GROUP BY ALL
    UNION ALL BY NAME
    SELECT false AS is_projected, feed_id, vertical, coalesce(sum(COLUMNS('_(cost|revenue)$')), 0)::DOUBLE
    FROM control_totals GROUP BY ALL
), rounded AS (
    SELECT *, 10 * round_even(amount / 10, 0)::BIGINT AS tens
    FROM (UNPIVOT sums ON COLUMNS('_(cost|revenue)$') INTO NAME measure_name VALUE amount)
)
SELECT feed_id, vertical, measure_name,
    min(tens) FILTER (is_projected) AS projected_tens, min(tens) FILTER (NOT is_projected) AS control_tens,
    CASE WHEN control_tens IS NULL THEN 'NO_CONTROL' WHEN projected_tens IS NULL THEN 'NO_FORECAST'
        WHEN projected_tens = control_tens THEN 'MATCH' ELSE 'DIFFERENT' END AS status
FROM rounded WHERE vertical IS NOT NULL GROUP BY 1, 2, 3
