-- Each listed day with h, its smallest positive finite modifier, or 1.
-- uses: dated_calendar
SELECT day_date, coalesce(min(modifier) FILTER (modifier > 0 AND isfinite(modifier)), 1) AS h
FROM dated_calendar WHERE day_date IS NOT NULL GROUP BY ALL
