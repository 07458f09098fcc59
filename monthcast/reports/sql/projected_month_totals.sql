-- Month totals at four grains.
-- uses: series_forecast
SELECT
    CASE WHEN grouping(vertical) = 0 THEN if(grouping(media_channel) = 0, 'series', 'vertical')
        ELSE if(grouping(media_channel) = 0, 'channel', 'total') END AS grain,
    vertical, media_channel, sum(COLUMNS('_(cost|revenue)$')),
    sum(if(record_type = 'Actual', revenue, 0)) AS actual_revenue,
    sum(if(record_type = 'Forecast', revenue, 0)) AS forecast_revenue
FROM series_forecast GROUP BY CUBE (vertical, media_channel) HAVING count(*) > 0
