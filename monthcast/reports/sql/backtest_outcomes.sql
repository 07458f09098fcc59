-- Actual over projected revenue in the backtest, sorted, per vertical and days left.
-- uses: forecast_backtest
SELECT vertical, days_left, list_sort(list(actual / projected)) AS ordered
FROM forecast_backtest WHERE round(projected, 6) > 0 GROUP BY ALL
