-- Each vertical's month revenue, projected from the loaded and from the expected revenue of its days.
-- uses: month_schedule, late_revenue_nowcast
SELECT vertical, sum(loaded_revenue * factor) AS projected, sum(expected_revenue * factor) AS corrected,
    if(projected > 0, corrected / projected - 1, NULL) AS uplift
FROM month_schedule JOIN late_revenue_nowcast n ON n.day_date = source_day GROUP BY vertical
