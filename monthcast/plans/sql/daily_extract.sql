-- The 32 days before the run day, per day and series.
-- uses: series_history
SELECT day_date, (isodow(day_date) - 1)::INT AS dow, * EXCLUDE (day_date, revenue, cost)
FROM series_history WHERE day_date >= DATE '2024-10-13'
