-- The change of each series' month revenue between consecutive uploads, by cause.
-- uses: published_revenue
WITH uploads AS (
    SELECT month_start, upload_date, coalesce(max(day_date) FILTER (record_type = 'Actual'), month_start - 1) AS anchor
    FROM published_revenue GROUP BY 1, 2
), changes AS (
    SELECT u.month_start, u.upload_date, p.upload_date AS previous_upload, vertical, media_channel,
        if(r.upload_date = p.upload_date, revenue, 0) AS was, if(r.upload_date = u.upload_date, revenue, 0) AS now,
        CASE WHEN day_date <= p.anchor THEN 'restated' WHEN day_date <= u.anchor THEN 'realized'
            ELSE 'reforecast' END AS cause
    FROM uploads u ASOF JOIN uploads p ON p.month_start = u.month_start AND p.upload_date < u.upload_date
    JOIN published_revenue r ON r.month_start = u.month_start AND r.upload_date IN (u.upload_date, p.upload_date)
)
SELECT month_start, upload_date, previous_upload, vertical, media_channel,
    sum(was)::DECIMAL(28, 2) AS previous_total, sum(now)::DECIMAL(28, 2) AS current_total,
    sum(if(cause = 'restated', now - was, 0))::DECIMAL(28, 2) AS restated,
    sum(if(cause = 'realized', now - was, 0))::DECIMAL(28, 2) AS realized,
    sum(if(cause = 'reforecast', now - was, 0))::DECIMAL(28, 2) AS reforecast
FROM changes GROUP BY ALL
