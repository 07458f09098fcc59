SELECT feed_id, vertical, 10 * round_even(COLUMNS('_(cost|revenue)$')::DOUBLE / 10, 0)::BIGINT FROM control_totals
