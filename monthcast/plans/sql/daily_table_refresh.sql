-- The daily table of a week ago, with the new extract merged in.
-- uses: daily_extract
WITH earlier AS (
    SELECT day_date, vertical, media_channel, sum(COLUMNS('_(cost|revenue)$'))::DECIMAL(28, 2)
    FROM covered_facts WHERE loaded_at <= TIMESTAMP '2024-11-07 06:00:00' AND day_date < DATE '2024-11-07'
    GROUP BY ALL
), fresh AS (SELECT * EXCLUDE (dow) FROM daily_extract)
SELECT *, 'FROZEN' AS change_type FROM earlier WHERE day_date < DATE '2024-10-13'
UNION ALL SELECT *, 'UNCHANGED' FROM (FROM fresh INTERSECT FROM earlier)
UNION ALL SELECT *, 'INSERTED' FROM fresh ANTI JOIN earlier USING (day_date, vertical, media_channel)
UNION ALL SELECT *, 'UPDATED'
FROM (FROM fresh EXCEPT FROM earlier) SEMI JOIN earlier USING (day_date, vertical, media_channel)
