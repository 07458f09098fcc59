-- Each channel's month, projected from its own newest day.
-- uses: channel_days, holiday_modifiers
WITH recent AS (
    SELECT *, max(day_date) OVER () AS newest, max(day_date) OVER (PARTITION BY media_channel) AS anchor_day
    FROM channel_days WHERE day_date BETWEEN DATE '2024-10-13' AND DATE '2024-11-13'
), days AS (
    SELECT last_day(max(day_date)) - unnest(range(day(last_day(max(day_date)))))::INT AS day_date FROM recent
)
SELECT media_channel, day_date, anchor_day, NULL::DATE AS mapped_from, 'Actual' AS record_type,
    revenue::DOUBLE AS revenue
FROM recent WHERE last_day(day_date) = last_day(newest)
UNION ALL
SELECT media_channel, d.day_date, anchor_day, r.day_date, 'Forecast',
    revenue * coalesce(own.h, 1) / coalesce(copied.h, 1)
FROM recent r JOIN days d ON d.day_date > anchor_day AND isodow(d.day_date) = isodow(r.day_date)
LEFT JOIN holiday_modifiers own ON own.day_date = d.day_date
LEFT JOIN holiday_modifiers copied ON copied.day_date = r.day_date
WHERE anchor_day >= newest - 6 AND r.day_date >= anchor_day - 6
