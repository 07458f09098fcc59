-- Each campaign's least-squares trend with weekday intercepts, carried to month end.
-- uses: campaign_days, holiday_modifiers
WITH points AS (
    SELECT campaign_id, isodow(day_date) AS weekday, day_date - DATE '2024-11-14' AS t, revenue / coalesce(h, 1) AS y
    FROM campaign_days LEFT JOIN holiday_modifiers USING (day_date)
    WHERE day_date BETWEEN DATE '2024-08-15' AND DATE '2024-11-13'
), means AS (
    SELECT campaign_id, weekday, avg(t) AS mean_t, avg(y) AS mean_y FROM points GROUP BY ALL
), trends AS (
    SELECT campaign_id, count(*)::INT AS n_days, regr_slope(y - mean_y, t - mean_t) AS trend
    FROM points JOIN means USING (campaign_id, weekday)
    GROUP BY ALL HAVING n_days >= 28 AND count(DISTINCT weekday) = 7 AND max(t) >= -7
), days AS (SELECT range AS t, DATE '2024-11-14' + range::INT AS day_date, isodow(day_date) AS weekday FROM range(17))
SELECT campaign_id, day_date, n_days, round(trend, 6) AS slope,
    round((mean_y + trend * (t - mean_t)) * coalesce(h, 1), 6) AS forecast_revenue
FROM trends JOIN means USING (campaign_id) JOIN days USING (weekday) LEFT JOIN holiday_modifiers USING (day_date)
