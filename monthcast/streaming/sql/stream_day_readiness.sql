-- When each vertical's day first exceeded 60% of what the week before led one to expect.
-- uses: covered_facts, holiday_modifiers
WITH days AS (
    SELECT day_date, vertical, coalesce(h, 1) AS h, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM covered_facts LEFT JOIN holiday_modifiers USING (day_date) GROUP BY ALL
), expectations AS (
    SELECT d.day_date, d.vertical, d.revenue, if(p.revenue > 0, p.revenue * d.h / p.h, NULL) AS expected
    FROM days d LEFT JOIN days p ON p.vertical = d.vertical AND p.day_date = d.day_date - 7
), running AS (
    SELECT day_date, vertical, loaded_at,
        sum(revenue) OVER (PARTITION BY day_date, vertical ORDER BY loaded_at) AS so_far
    FROM covered_facts
)
SELECT e.*, min(loaded_at) FILTER (so_far > round(0.6 * expected, 6)) AS ready_at
FROM expectations e JOIN running USING (day_date, vertical) GROUP BY ALL
