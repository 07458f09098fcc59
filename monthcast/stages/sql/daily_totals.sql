-- uses: daily_extract
SELECT day_date, sum(COLUMNS('_(cost|revenue)$')) FROM daily_extract GROUP BY ALL
