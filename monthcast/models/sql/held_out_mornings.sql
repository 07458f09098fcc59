-- What was seen and what finally came on the mornings that the partial-load classifier is tested on.
-- uses: labelled_facts
WITH timed AS (SELECT *, loaded_at <= day_date + INTERVAL 30 HOURS AS on_time FROM labelled_facts), mornings AS (
    SELECT DISTINCT media_channel, day_date + unnest(range(1, 8))::INT AS day_date FROM timed WHERE on_time
)
SELECT media_channel, day_date, coalesce(sum(revenue) FILTER (on_time), 0) AS seen_revenue,
    coalesce(sum(revenue), 0) AS final_revenue, final_revenue > 0 AND seen_revenue * 5 < final_revenue * 3 AS is_partial
FROM mornings LEFT JOIN timed USING (media_channel, day_date)
WHERE day_date BETWEEN DATE '2024-09-01' AND DATE '2024-10-31' GROUP BY 1, 2
