-- Each campaign's month, filled with its last week and not scaled.
-- uses: campaign_days
WITH recent AS (
    SELECT * FROM campaign_days WHERE day_date BETWEEN DATE '2024-10-13' AND DATE '2024-11-13'
), days AS (
    SELECT ahead, anchor_day + ahead::INT AS day_date, day_date - 7 * greatest(ceil(ahead / 7), 0)::INT AS source_day
    FROM (SELECT max(day_date) AS anchor_day, unnest(range(-30, 31)) AS ahead FROM recent)
    WHERE last_day(day_date) = last_day(anchor_day)
)
SELECT campaign_id, d.day_date, (isodow(d.day_date) - 1)::INT AS dow, if(ahead > 0, r.day_date, NULL) AS mapped_from,
    if(ahead > 0, 'Forecast', 'Actual') AS record_type, coalesce(revenue, 0) AS revenue, coalesce(cost, 0) AS cost
FROM days d LEFT JOIN recent r ON r.day_date = source_day WHERE r.day_date IS NOT NULL OR ahead > 0
