-- uses: series_forecast
SELECT vertical, sum(COLUMNS('_(cost|revenue)$')) FROM series_forecast GROUP BY ALL
