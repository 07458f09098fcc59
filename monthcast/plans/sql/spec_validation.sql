-- The faults of each job spec.
WITH nulls AS (
    SELECT upper(name) AS name, n_null
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM revenue_facts) ON COLUMNS(*) INTO NAME name VALUE n_null)
    UNION ALL
    SELECT unnest(['CALL_COST', 'CALL_REVENUE', 'CLICK_COST', 'CLICK_REVENUE', 'LEAD_COST', 'LEAD_REVENUE']), 0
), fields AS (
    SELECT spec_id, field,
        [upper(trim(part, ' ')) FOR part IN if(field LIKE '%list', string_split(text, ','), [text])
            IF trim(part, ' ') <> ''] AS names
    FROM job_specs UNPIVOT INCLUDE NULLS (text FOR field IN (dimension_list, measure_list, date_col_name, target_table))
), checked AS (
    SELECT DISTINCT spec_id, name AS subject, n_null,
        CASE WHEN field = 'dimension_list' AND n_null IS NULL THEN 'missing_dimension'
            WHEN field = 'dimension_list' AND n_null > 0 THEN 'null_dimension'
            WHEN field = 'measure_list' AND n_null IS NULL THEN 'missing_measure'
            WHEN field = 'measure_list' AND name IN ('CREATED_DAY', 'LOADED_AT', 'VERTICAL', 'MEDIA_CHANNEL')
                THEN 'non_numeric_measure'
            WHEN field = 'date_col_name' AND name NOT IN ('CREATED_DAY', 'LOADED_AT') THEN 'bad_date_column'
            WHEN field = 'target_table' AND NOT contains(name, '.') THEN 'unqualified_table' END AS check_name
    FROM (SELECT spec_id, field, unnest(names) AS name FROM fields) LEFT JOIN nulls USING (name)
    UNION ALL
    SELECT spec_id, field, NULL, 'empty_field' FROM fields WHERE coalesce(len(names), 0) = 0
)
SELECT spec_id, check_name, subject,
    if(check_name IN ('null_dimension', 'non_numeric_measure', 'unqualified_table'), 'WARN', 'ERROR') AS severity,
    if(check_name = 'null_dimension', n_null, NULL) AS null_rows
FROM checked WHERE check_name IS NOT NULL
