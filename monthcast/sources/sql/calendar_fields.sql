-- The fields of each line of a calendar file of an accepted type; null if its quoting is broken.
WITH patterns AS (
    SELECT *, CASE right(file_name, 4) WHEN '.csv' THEN ',' WHEN '.txt' THEN chr(9) END AS sep,
        '("(?:[^"]|"")*"|[^"' || sep || ']*)' || sep AS field
    FROM calendar_lines
)
SELECT file_name, line_no, line_text,
    CASE WHEN regexp_full_match(line_text || sep, '(?:' || field || ')+') THEN
        [if(text LIKE '"%', replace(text[2:-2], '""', '"'), text)
            FOR text IN regexp_extract_all(line_text || sep, field, 1)]
    END AS fields
FROM patterns WHERE sep IS NOT NULL
