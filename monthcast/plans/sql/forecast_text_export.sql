-- The month forecast with its dates and dimensions as text that is never null.
-- uses: month_forecast
SELECT * REPLACE (
    day_date::VARCHAR AS day_date, coalesce(mapped_from::VARCHAR, '') AS mapped_from,
    coalesce(vertical, '') AS vertical, coalesce(media_channel, '') AS media_channel
) FROM month_forecast
