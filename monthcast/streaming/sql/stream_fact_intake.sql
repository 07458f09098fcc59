-- Each fact's earliest delivery, and how it arrived.
-- uses: labelled_facts
SELECT fact_id, day_date AS created_day, campaign_id, loaded_at, revenue::DECIMAL(28, 2) AS revenue,
    CASE WHEN day_date IS NULL THEN 'UNDATED' WHEN day_date > loaded_at::DATE THEN 'AHEAD'
        WHEN day_date < loaded_at::DATE - 32 THEN 'TOO_LATE'
        WHEN loaded_at > day_date + INTERVAL 30 HOURS THEN 'LATE' ELSE 'ON_TIME' END AS arrival,
    arrival NOT IN ('LATE', 'ON_TIME') AS quarantined
FROM labelled_facts QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY loaded_at) = 1
