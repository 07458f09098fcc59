-- Each feed's place in its month, and whether it has enough days.
-- uses: feed_ingest
SELECT feed_id, max(day_date) AS anchor_day,
    CASE WHEN day(anchor_day + 1) = 1 THEN 'EOM' WHEN day(anchor_day) BETWEEN 2 AND 7 THEN 'first_7_days'
        ELSE 'mid_month' END AS phase,
    day(last_day(anchor_day))::INT AS days_in_month, day(anchor_day)::INT AS days_elapsed,
    days_in_month - days_elapsed AS days_left, if(phase = 'first_7_days', 7, days_elapsed) AS days_needed,
    count(DISTINCT day_date)::INT AS distinct_days, distinct_days >= days_needed AS sufficient
FROM feed_ingest WHERE NOT quarantined GROUP BY feed_id
