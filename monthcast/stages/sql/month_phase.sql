-- uses: feed_history_sufficiency
SELECT feed_id, anchor_day, phase FROM feed_history_sufficiency
