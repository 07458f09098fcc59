-- The snapshots' rows, once each, with their revenue in cents.
SELECT *, date_trunc('month', day_date)::DATE AS month_start,
    list_sum([if(isfinite(x), x, 0)::DECIMAL(28, 2) FOR x IN [call_revenue, click_revenue, lead_revenue]]) AS revenue
FROM (SELECT DISTINCT * EXCLUDE (updated_at) FROM forecast_snapshots)
