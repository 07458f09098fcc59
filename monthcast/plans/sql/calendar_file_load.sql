-- Each calendar entry with its status and factors.
-- uses: calendar_headers
WITH parsed AS (
    SELECT *, fields[list_position(names, 'DAY_DATE')] AS day_text,
        fields[list_position(names, 'HOLIDAY_PCT_MODIFIER')] AS modifier_text,
        CASE WHEN regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND day_text NOT LIKE '%/0000'
            THEN try_strptime(day_text, '%m/%d/%Y')::DATE END AS listed_day,
        CASE WHEN modifier_text IN ('', 'NaN') THEN 1
            WHEN regexp_full_match(modifier_text, '[0-9]*\.?[0-9]*') THEN try_cast(modifier_text AS DOUBLE)
        END AS modifier,
        CASE WHEN fields IS NULL OR len(fields) <> len(names) THEN 'MALFORMED'
            WHEN listed_day IS NULL THEN 'BAD_DATE' WHEN coalesce(modifier, 0) <= 0 THEN 'BAD_MODIFIER' END AS fault,
        if(fault IS NULL, listed_day, NULL) AS day_date
    FROM calendar_fields JOIN calendar_headers USING (file_name) WHERE line_no > 1 AND line_text <> ''
)
SELECT file_name, line_no,
    coalesce(fault, if(count(*) OVER (PARTITION BY file_name, day_date) > 1, 'DUPLICATE', 'OK')) AS status,
    day_date, if(fault IS NULL, nullif(fields[list_position(names, 'DAY_COMMENTS')], ''), NULL) AS day_comments,
    if(fault IS NULL, modifier, NULL) AS softener, 1 / softener AS magnifier
FROM parsed
