-- uses: feed_history_sufficiency
SELECT feed_id, anchor_day, days_in_month, days_elapsed, days_left FROM feed_history_sufficiency
