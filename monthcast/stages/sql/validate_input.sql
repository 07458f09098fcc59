-- uses: feed_ingest
SELECT 'extract_rows' AS check_name, count(*)::DOUBLE AS observed, if(count(*) < 2, 'ERROR', 'OK') AS severity
FROM feed_ingest
UNION ALL
SELECT 'null_' || name, n_null, if(name = 'day_date', 'ERROR', 'WARN') FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS('day_date|vertical|media_channel')) FROM feed_ingest)
    ON COLUMNS(*) INTO NAME name VALUE n_null
) WHERE n_null > 0
UNION ALL
SELECT 'non_numeric_measure_'
    || unnest(['call_cost', 'call_revenue', 'click_cost', 'click_revenue', 'lead_cost', 'lead_revenue']), NULL, 'WARN'
