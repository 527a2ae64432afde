WITH
-- include staging/uploaded_files
, resources AS (
    SELECT *, props['resource_type'] AS resource_type, texts['resource_id'] AS resource_id
    FROM descriptors JOIN record_rows USING (data_path) WHERE NOT is_mutsig
),
first_definitions AS (
    FROM resources WHERE resource_type = 'DEFINITION'
    QUALIFY row_number() OVER (PARTITION BY folder, resource_id ORDER BY meta_path, line_no) = 1
)
SELECT l.meta_path, l.resource_type, l.texts['patient_id'] AS patient_id,
    l.texts['sample_id'] AS sample_id, l.resource_id, l.texts['url'] AS url,
    d.meta_path IS NOT NULL AS is_defined, d.texts['display_name'] AS display_name,
    TRY_CAST(d.wholes['open_by_default'] AS UTINYINT)::SMALLINT AS open_by_default,
    TRY_CAST(d.wholes['priority'] AS INTEGER) AS priority
FROM resources l LEFT JOIN first_definitions d USING (folder, resource_id)
WHERE l.resource_type IN ('STUDY', 'PATIENT', 'SAMPLE')
