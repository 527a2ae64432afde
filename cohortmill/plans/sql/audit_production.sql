WITH added AS (
-- include publishing/publish_change_sets
),
key_columns(target_table, own, others) AS (VALUES
    ('cancer_study', 'cancer_study_id', []),
    ('patient', 'internal_id', ['cancer_study_id']),
    ('clinical_attribute_meta', NULL, ['cancer_study_id']),
    ('clinical_patient', NULL, ['cancer_study_id', 'internal_id']),
    ('sample', 'internal_id', ['cancer_study_id', 'patient_id']),
    ('clinical_sample', NULL, ['cancer_study_id', 'internal_id']),
    ('genetic_profile', 'genetic_profile_id', ['cancer_study_id']),
    ('mutation_event', 'mutation_event_id', []),
    ('mutation', NULL, ['cancer_study_id', 'genetic_profile_id', 'mutation_event_id', 'sample_id'])
),
rules AS (
    SELECT target_table, own AS column_name, unnest(['repeated_key', 'skipped_key']) AS rule
    FROM key_columns WHERE own IS NOT NULL
    UNION ALL
    SELECT target_table, unnest(others), 'dangling_key' FROM key_columns
)
SELECT target_table, column_name, rule, sum(rows_added)::BIGINT AS checked_rows,
    0::BIGINT AS violations
FROM rules JOIN added USING (target_table)
GROUP BY target_table, column_name, rule
