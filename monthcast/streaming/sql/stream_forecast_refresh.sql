-- The live forecast, for facts whose newest load time falls on the run day.
-- uses: month_forecast, completeness_gate
SELECT *, (SELECT max(loaded_at) FROM revenue_facts) AS refreshed_at, (
    SELECT CASE WHEN bool_or(status IN ('FAIL', 'NO_BASELINE')) THEN 'FAIL' WHEN bool_or(status = 'WARN') THEN 'WARN'
        ELSE 'PASS' END
    FROM completeness_gate
) AS gate_status
FROM month_forecast
