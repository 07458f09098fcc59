-- The calendar's rows with their day, null where it cannot be read.
SELECT
    CASE WHEN regexp_full_match(day_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND day_date NOT LIKE '%/0000'
        THEN try_strptime(day_date, '%m/%d/%Y')::DATE END AS day_date,
    holiday_pct_modifier AS modifier
FROM holiday_calendar
