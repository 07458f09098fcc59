-- The days and channels that hold second deliveries.
-- uses: labelled_facts
SELECT day_date AS created_day, media_channel, count(*) AS n_rows, count(*) FILTER (is_extra) AS n_extra,
    sum(f.revenue)::DECIMAL(28, 2) AS revenue, sum(f.revenue) FILTER (is_extra)::DECIMAL(28, 2) AS extra_revenue,
    max(loaded_at) FILTER (is_extra) AS last_repeat_at
FROM (SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at) > 1 AS is_extra FROM labelled_facts) f
GROUP BY ALL HAVING n_extra > 0
