-- uses: series_history
SELECT day_date, (isodow(day_date) - 1)::INT AS dow, vertical, media_channel FROM series_history
