-- Counts per month and fact column.
WITH texts AS (
    SELECT date_trunc('month', created_day)::DATE AS month_start,
        COLUMNS(* EXCLUDE (fact_id, created_day, loaded_at))::VARCHAR
    FROM revenue_facts
)
SELECT month_start, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
    count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (text LIKE '-%' AND regexp_matches(column_name, 'cost|revenue')) AS n_negative,
    count(DISTINCT text) AS n_distinct
FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (month_start)))) GROUP BY ALL
