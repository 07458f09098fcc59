-- Each measure's total on the anchor and on the earlier days of its weekday, net of holidays.
-- uses: normalized_extract
SELECT measure_name, day_date, anchor_day, is_holiday, sum(normal) AS total
FROM normalized_extract WHERE isodow(day_date) = isodow(anchor_day) GROUP BY ALL
