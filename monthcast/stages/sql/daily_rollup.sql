-- uses: series_history
SELECT * EXCLUDE (revenue, cost) FROM series_history
