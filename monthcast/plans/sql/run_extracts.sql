-- The extract that each scheduled start, and each run that publishes to the database, could make.
-- uses: covered_facts
WITH starts AS (
    SELECT run_ts FROM job_runs
    UNION SELECT unnest(['2024-11-13 06:00:00', '2024-11-14 12:00:00']::TIMESTAMP[])
)
SELECT run_ts, day_date, vertical, media_channel, sum(COLUMNS('_(cost|revenue)$'))
FROM starts JOIN covered_facts ON loaded_at <= run_ts AND run_ts::DATE - day_date BETWEEN 1 AND 32
GROUP BY ALL
