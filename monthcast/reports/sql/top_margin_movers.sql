-- Per vertical, the ten largest rises and falls of margin against last month.
-- uses: series_forecast
WITH ahead AS (
    SELECT vertical, media_channel, round(sum(revenue - cost), 6) AS margin FROM series_forecast GROUP BY ALL
), behind AS (
    SELECT vertical, media_channel, sum(revenue - cost) AS margin FROM series_history
    WHERE date_diff('month', day_date, (SELECT max(day_date) FROM daily_extract)) = 1 GROUP BY ALL
), changes AS (
    SELECT vertical, media_channel, coalesce(ahead.margin, 0) AS projected_margin,
        coalesce(behind.margin, 0)::DECIMAL(28, 2) AS prior_margin, projected_margin - prior_margin AS margin_change,
        if(margin_change > 0, 'UP', 'DOWN') AS direction
    FROM ahead FULL JOIN behind USING (vertical, media_channel)
)
SELECT vertical, direction,
    row_number() OVER (PARTITION BY vertical, direction ORDER BY round(abs(margin_change), 6) DESC, media_channel)::INT
        AS place,
    media_channel, projected_margin, prior_margin, margin_change
FROM changes WHERE round(margin_change, 6) <> 0 QUALIFY place <= 10
