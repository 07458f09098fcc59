-- uses: anchor_deltas
SELECT measure_name, min(delta) FILTER (round(delta, 6) > 0) AS gap
FROM completeness_gate LEFT JOIN anchor_deltas USING (measure_name) GROUP BY ALL
