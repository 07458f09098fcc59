-- The headers that name the day and the modifier once each.
-- uses: calendar_fields
SELECT file_name, fields AS names FROM calendar_fields
WHERE line_no = 1
    AND list_sort([name FOR name IN fields IF name IN ('DAY_DATE', 'HOLIDAY_PCT_MODIFIER')])
        = ['DAY_DATE', 'HOLIDAY_PCT_MODIFIER']
