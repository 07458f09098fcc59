-- All covered facts per day and series.
-- uses: covered_facts
SELECT day_date, vertical, media_channel, sum(COLUMNS('_(cost|revenue)$'))::DECIMAL(28, 2),
    count(*) AS n_facts, max(loaded_at) AS last_loaded_at
FROM covered_facts GROUP BY ALL
