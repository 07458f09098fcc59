-- The covered facts before the run day, per day and series.
-- uses: covered_facts
SELECT day_date, vertical, media_channel, sum(COLUMNS('(cost|revenue)$'))::DECIMAL(28, 2)
FROM covered_facts WHERE day_date < DATE '2024-11-14' GROUP BY ALL
