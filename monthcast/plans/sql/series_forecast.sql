-- The month forecast without placeholders, with each row's revenue and cost.
-- uses: month_forecast
SELECT *, call_revenue + click_revenue + lead_revenue AS revenue, call_cost + click_cost + lead_cost AS cost
FROM month_forecast WHERE vertical IS NOT NULL
