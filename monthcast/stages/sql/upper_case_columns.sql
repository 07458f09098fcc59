SELECT * FROM daily_feeds AS renamed (
    FEED_ID, CREATED_DAY, VERTICAL, MEDIA_CHANNEL,
    CALL_COST, CALL_REVENUE, CLICK_COST, CLICK_REVENUE, LEAD_COST, LEAD_REVENUE
)
