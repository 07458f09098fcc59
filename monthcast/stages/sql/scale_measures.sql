-- uses: holiday_adjustment
SELECT day_date, mapped_from, vertical, media_channel, holiday_factor, COLUMNS('_(cost|revenue)$')
FROM holiday_adjustment WHERE holiday_factor <> 1
