-- Per vertical, what its fact rows add to the projected month revenue: the figures that a sample estimates.
-- uses: month_schedule
SELECT vertical, count(*) AS n_facts, sum(revenue * weight) AS total, sum((revenue * weight) ^ 2) AS squares
FROM covered_facts JOIN (SELECT source_day, sum(factor) AS weight FROM month_schedule GROUP BY ALL)
    ON day_date = source_day AND day_date >= DATE '2024-10-13'
GROUP BY ALL
