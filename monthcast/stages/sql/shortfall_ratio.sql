-- uses: anchor_deltas
SELECT measure_name, day_date, abs(delta / nullif(total, 0)) AS shortfall
FROM anchor_deltas JOIN weekday_totals USING (measure_name, day_date)
