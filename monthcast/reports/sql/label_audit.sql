-- What happens to each raw vertical.
-- uses: labelled_facts
SELECT raw_vertical, vertical AS clean_vertical,
    CASE WHEN contains(raw_vertical, 'Insurance') THEN 'KEPT'
        WHEN contains(translate(raw_vertical, 'INSURACE', 'insurace'), 'insurance') THEN 'NEAR_MISS'
        ELSE 'DROPPED' END AS outcome,
    count(*) AS n_rows, count(*) FILTER (coalesce(raw_channel, '') = '') AS n_blank_channels,
    min(day_date) AS first_day, max(day_date) AS last_day, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM labelled_facts GROUP BY ALL
