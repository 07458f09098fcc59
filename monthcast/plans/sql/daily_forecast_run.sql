-- The snapshot history after a run: unchanged if a check blocks, else with the run day replaced.
-- uses: run_findings, overlapping_runs_publish
SELECT * FROM forecast_snapshots WHERE 'ERROR' IN (SELECT severity FROM run_findings)
UNION ALL BY NAME
SELECT * FROM overlapping_runs_publish WHERE 'ERROR' NOT IN (SELECT severity FROM run_findings)
