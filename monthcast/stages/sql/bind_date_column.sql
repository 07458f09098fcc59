SELECT feed_id, created_day,
    CASE WHEN created_day LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(created_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(created_day, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS day_date,
    vertical, media_channel
FROM daily_feeds
