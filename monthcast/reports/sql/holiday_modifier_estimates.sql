-- Each past holiday's revenue against the ordinary days one and two weeks around it.
-- uses: series_history, holiday_modifiers
WITH daily AS (
    SELECT vertical, day_date, h, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM series_history LEFT JOIN holiday_modifiers USING (day_date) GROUP BY ALL
)
SELECT d.day_date, d.vertical, count(near.day_date)::INT AS n_reference_days, d.revenue,
    avg(near.revenue) AS normal_revenue, if(normal_revenue > 0, d.revenue / normal_revenue, NULL) AS estimated_modifier,
    d.h AS calendar_modifier
FROM daily d
LEFT JOIN daily near ON near.vertical = d.vertical AND near.h IS NULL AND abs(near.day_date - d.day_date) IN (7, 14)
WHERE d.h IS NOT NULL GROUP BY d.day_date, d.vertical, d.revenue, d.h
