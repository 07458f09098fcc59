-- uses: feed_ingest
SELECT feed_id, day_date, vertical, media_channel, coalesce(COLUMNS('_(cost|revenue)$'), 0) FROM feed_ingest
