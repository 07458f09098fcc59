-- Every fact with its cleaned labels, its six measures, its revenue and its cost.
SELECT
    fact_id, campaign_id, loaded_at, created_day AS day_date, f.vertical AS raw_vertical,
    regexp_replace(
        coalesce(nullif(f.vertical, ''), 'NULL'),
        '^(Auto|Home|Motorcycle|Small Business|Health|Life) Insurance$', 'Insurance, \1'
    ) AS vertical,
    f.media_channel AS raw_channel,
    coalesce(nullif(f.media_channel, ''), 'NULL') AS media_channel,
    list_sum([0, call_cost_media, call_cost_center])::DECIMAL(18, 2) AS call_cost,
    list_sum([0, call_revenue_net, call_revenue_center])::DECIMAL(18, 2) AS call_revenue,
    list_sum([0, click_cost_media, click_cost_cpa, click_cost_ppc, click_cost_cpc, click_cost_display])
        ::DECIMAL(18, 2) AS click_cost,
    list_sum([0, click_revenue_net, click_revenue_cpa, click_revenue_cpc, click_revenue_display])
        ::DECIMAL(18, 2) AS click_revenue,
    coalesce(lead_cost_commission, 0) AS lead_cost,
    coalesce(lead_revenue_net, 0) AS lead_revenue,
    call_revenue + click_revenue + lead_revenue AS revenue,
    call_cost + click_cost + lead_cost AS cost
FROM revenue_facts f
