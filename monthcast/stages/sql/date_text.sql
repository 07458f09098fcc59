-- uses: forecast_text_export
SELECT day_date, mapped_from, vertical, media_channel FROM forecast_text_export
