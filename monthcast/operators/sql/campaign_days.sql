-- Revenue and cost per day and campaign, over all verticals.
-- uses: labelled_facts
SELECT campaign_id, day_date, sum(revenue)::DECIMAL(28, 2) AS revenue, sum(cost)::DECIMAL(28, 2) AS cost
FROM labelled_facts GROUP BY ALL
