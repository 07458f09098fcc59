-- Every check of the daily job.
-- uses: completeness_gate
SELECT 'calendar_bad_dates' AS check_name, count(*)::DOUBLE AS observed, if(count(*) > 0, 'ERROR', 'OK') AS severity
FROM dated_calendar WHERE day_date IS NULL
UNION ALL
SELECT 'calendar_repeated_days', count(*), if(count(*) > 0, 'ERROR', 'OK')
FROM (SELECT day_date FROM dated_calendar GROUP BY ALL HAVING count(day_date) > 1)
UNION ALL
SELECT 'calendar_bad_modifiers', count(*), if(count(*) > 0, 'ERROR', 'OK')
FROM dated_calendar WHERE modifier <= 0 OR isinf(modifier)
UNION ALL
SELECT 'calendar_days_ahead', count(*), if(count(*) < 8, 'WARN', 'OK')
FROM holiday_modifiers WHERE day_date > DATE '2024-11-14'
UNION ALL
SELECT 'extract_rows', count(*), if(count(*) < 2, 'ERROR', 'OK') FROM daily_extract
UNION ALL
SELECT 'history_days', n_days, if(n_days < if(newest BETWEEN 2 AND 7, 7, newest), 'ERROR', 'OK')
FROM (SELECT count(DISTINCT day_date) AS n_days, day(max(day_date)) AS newest FROM daily_extract)
WHERE n_days > 0
UNION ALL
SELECT 'completeness_' || measure_name, shortfall,
    CASE status WHEN 'PASS' THEN 'OK' WHEN 'WARN' THEN 'WARN' ELSE 'ERROR' END
FROM completeness_gate
