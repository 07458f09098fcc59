-- Each feed's verdict, and the rows and revenue that it published.
-- uses: feed_validation, feed_completeness_gate, feed_forecasts
WITH verdicts AS (
    SELECT feed_id,
        CASE WHEN status = 'ERROR' THEN 'INVALID'
            WHEN feed_id IN (SELECT feed_id FROM feed_completeness_gate WHERE status IN ('FAIL', 'NO_BASELINE'))
                THEN 'INCOMPLETE'
            WHEN NOT sufficient THEN 'INSUFFICIENT' ELSE 'PUBLISHED' END AS verdict
    FROM feed_validation LEFT JOIN feed_history_sufficiency USING (feed_id)
)
SELECT v.feed_id, verdict, count(*) FILTER (record_type = 'Actual') AS n_actual,
    count(*) FILTER (record_type = 'Forecast') AS n_forecast,
    coalesce(sum(call_revenue + click_revenue + lead_revenue), 0) AS month_revenue
FROM verdicts v LEFT JOIN feed_forecasts f ON f.feed_id = v.feed_id AND verdict = 'PUBLISHED' GROUP BY ALL
