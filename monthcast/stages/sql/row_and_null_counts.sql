SELECT count(*) AS n_rows, n_rows - count(created_day) AS null_created_day, n_rows - count(vertical) AS null_vertical,
    n_rows - count(media_channel) AS null_media_channel, n_rows - count(campaign_id) AS null_campaign_id
FROM revenue_facts
