-- uses: month_forecast
SELECT * FROM month_forecast
