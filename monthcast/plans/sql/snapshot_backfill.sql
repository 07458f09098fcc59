-- The snapshot of the last published start of each date.
-- uses: run_snapshots, run_verdicts
SELECT * FROM run_snapshots
WHERE updated_at IN (SELECT max(run_ts) FROM run_verdicts WHERE verdict = 'PUBLISHED' GROUP BY run_ts::DATE)
