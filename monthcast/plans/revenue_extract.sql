-- The standard extract of the daily job: the covered facts of the extract's days, per day and series.
-- Copy this file to forecast something else. The job binds the days, and the facts under the labels and measures
-- that all reports use.
SELECT
    day_date AS created_day,
    vertical,
    media_channel,
    sum(call_cost) AS call_cost,
    sum(call_revenue) AS call_revenue,
    sum(click_cost) AS click_cost,
    sum(click_revenue) AS click_revenue,
    sum(lead_cost) AS lead_cost,
    sum(lead_revenue) AS lead_revenue
FROM {covered_facts}
WHERE day_date BETWEEN :first_day AND date_sub(:run_day, 1)
GROUP BY ALL
