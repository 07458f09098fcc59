-- uses: completeness_gate
SELECT measure_name, day_date, total - anchor_total AS delta
FROM weekday_totals JOIN completeness_gate USING (measure_name, anchor_day) WHERE day_date < anchor_day
