-- uses: feed_history_sufficiency
SELECT feed_id, anchor_day + ahead AS day_date, (isodow(day_date) - 1)::INT AS dow,
    day_date - 7 * ceil(ahead / 7)::INT AS source_day
FROM (SELECT *, unnest(range(1, days_left + 1))::INT AS ahead FROM feed_history_sufficiency)
