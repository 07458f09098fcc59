-- The fault counts of each feed.
-- uses: feed_ingest
SELECT feed_id, count(*) AS n_rows, n_rows - count(day_date) AS n_bad_days,
    n_rows - count(vertical) AS n_null_verticals, n_rows - count(media_channel) AS n_null_channels,
    sum(f.n_bad_amounts)::BIGINT AS n_bad_amounts,
    count(day_date) - count(DISTINCT (day_date, vertical, media_channel)) FILTER (NOT quarantined) AS n_repeated,
    CASE WHEN n_rows = 1 OR n_bad_days > 0 THEN 'ERROR'
        WHEN n_null_verticals + n_null_channels + sum(f.n_bad_amounts) + n_repeated > 0 THEN 'WARN'
        ELSE 'OK' END AS status
FROM feed_ingest f GROUP BY feed_id
