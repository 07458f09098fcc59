-- Revenue per day and channel, over all verticals.
-- uses: labelled_facts
SELECT media_channel, day_date, sum(revenue)::DECIMAL(28, 2) AS revenue FROM labelled_facts GROUP BY ALL
