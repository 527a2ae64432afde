WITH declared AS (
    SELECT stage_meta_id, attr_id,
        min(translate(attr_type, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
            AS declared_type
    FROM staged_attributes GROUP BY ALL
),
judged AS (
    SELECT *, CASE declared_type
        WHEN 'BOOLEAN' THEN lower(attr_value) NOT IN ('true', 'false')
        WHEN 'NUMBER' THEN isfinite(TRY_CAST(regexp_extract(attr_value,
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)) IS NOT TRUE
    END AS is_bad
    FROM (
        SELECT 'patient' AS attr_level, * FROM staged_patient_values
        UNION ALL BY NAME SELECT 'sample' AS attr_level, * FROM staged_sample_values
    )
    LEFT JOIN declared USING (stage_meta_id, attr_id)
)
SELECT attr_level, stage_meta_id, attr_id, declared_type, count(*) AS value_rows,
    count(*) - count(attr_value) AS null_values, count(attr_value) FILTER (is_bad) AS bad_values,
    min(attr_value) FILTER (is_bad) AS first_bad_value
FROM judged GROUP BY ALL
