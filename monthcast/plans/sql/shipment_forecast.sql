-- Shipped revenue and quantity, projected with the shipping calendar.
WITH daily AS (
    SELECT l_shipdate::DATE AS day_date, l_returnflag, l_linestatus,
        sum(l_extendedprice) FILTER (NOT isnan(l_extendedprice)) AS revenue,
        sum(l_quantity) FILTER (NOT isnan(l_quantity)) AS quantity
    FROM lineitem WHERE l_shipdate::DATE BETWEEN DATE '2000-10-13' AND DATE '2000-11-13' GROUP BY ALL
), modifiers (day_date, h) AS (
    VALUES (DATE '2000-11-10', 0.8), (DATE '2000-11-22', 0.8), (DATE '2000-11-23', 0.5), (DATE '2000-11-24', 0.5)
), days AS (
    SELECT ahead, anchor_day + ahead::INT AS day_date, day_date - 7 * greatest(ceil(ahead / 7), 0)::INT AS source_day
    FROM (SELECT max(day_date) AS anchor_day, unnest(range(-30, 31)) AS ahead FROM daily)
    WHERE last_day(day_date) = last_day(anchor_day)
)
SELECT d.day_date, if(ahead > 0, s.day_date, NULL) AS mapped_from, if(ahead > 0, 'Forecast', 'Actual') AS record_type,
    l_returnflag, l_linestatus, coalesce(COLUMNS('revenue|quantity') * coalesce(own.h, 1) / coalesce(copied.h, 1), 0)
FROM days d
LEFT JOIN daily s ON s.day_date = source_day
LEFT JOIN modifiers own ON own.day_date = d.day_date AND ahead >= 0
LEFT JOIN modifiers copied ON copied.day_date = source_day AND ahead > 0
WHERE s.day_date IS NOT NULL OR ahead > 0
