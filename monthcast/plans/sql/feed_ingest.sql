-- Each delivered row, typed.
WITH dated AS (
    SELECT *,
        CASE WHEN created_day LIKE '%0000%' THEN NULL
            WHEN regexp_full_match(created_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(created_day, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS day_date
    FROM daily_feeds
)
SELECT feed_id, day_date, (isodow(day_date) - 1)::INT AS dow, vertical, media_channel,
    try_cast(regexp_extract(COLUMNS('_(cost|revenue)$'), '^-?[0-9]{1,10}(\.[0-9]{1,2})?$') AS DECIMAL(12, 2)),
    len([text FOR text IN [call_cost, call_revenue, click_cost, click_revenue, lead_cost, lead_revenue]
        IF NOT regexp_full_match(text, '|NaN|-?[0-9]{1,10}(\.[0-9]{1,2})?')])::INT AS n_bad_amounts,
    day_date IS NULL AS quarantined
FROM dated
