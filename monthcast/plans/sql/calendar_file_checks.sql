-- The judgement on each calendar file.
-- uses: calendar_file_load
SELECT *,
    CASE WHEN right(file_name, 4) NOT IN ('.csv', '.txt') THEN 'BAD_TYPE'
        WHEN file_name NOT IN (SELECT file_name FROM calendar_headers) THEN 'BAD_HEADER'
        WHEN n_faults > 0 THEN 'ERROR'
        WHEN horizon_day IS NULL OR horizon_day <= DATE '2024-11-14' THEN 'STALE' ELSE 'OK' END AS status,
    file_name IN (SELECT file_name FROM calendar_headers) AND n_faults = 0 AS usable
FROM (
    SELECT file_name, count(line_no) AS n_entries, count(*) FILTER (status <> 'OK') AS n_faults,
        list_reverse_sort(list_distinct(list(day_date)))[8] AS horizon_day
    FROM (SELECT DISTINCT file_name FROM calendar_lines) LEFT JOIN calendar_file_load USING (file_name)
    GROUP BY ALL
)
