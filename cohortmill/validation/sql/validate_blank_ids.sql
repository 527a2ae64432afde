WITH
-- include staging/uploaded_files
, matrix_ids(staging_table, names) AS (VALUES
    ('protein_level', ['composite_element_ref', 'sample_id']),
    ('geneset', ['geneset_id', 'sample_id']),
    ('generic_assay', ['entity_stable_id']),
    ('gene_panel', ['sample_id', 'profile_id', 'panel_id'])
),
record_ids(staging_table, file_key, resource_type, names) AS (VALUES
    ('driver_annotations', 'annotations_filename', NULL, ['sample_id']),
    ('resource_definition', 'data_filename', 'DEFINITION',
        ['resource_id', 'display_name', 'resource_type']),
    ('resource_study', 'data_filename', 'STUDY', ['resource_id']),
    ('resource_patient', 'data_filename', 'PATIENT', ['resource_id', 'patient_id']),
    ('resource_sample', 'data_filename', 'SAMPLE', ['resource_id', 'patient_id', 'sample_id'])
),
required_cells AS (
    SELECT meta_path, staging_table, unnest(names) AS column_name,
        unnest([first_id, label, cell][:len(names)]) AS content
    FROM observations JOIN matrix_ids USING (staging_table)
    UNION ALL
    SELECT meta_path, staging_table, unnest(names), unnest([texts[name] FOR name IN names])
    FROM (
        SELECT meta_path, staging_table, names, paths[file_key] AS data_path
        FROM descriptors
        JOIN record_ids ON resource_type IS NULL OR resource_type = props['resource_type']
    )
    JOIN record_rows USING (data_path) WHERE NOT is_mutsig
)
SELECT meta_path, staging_table, column_name, count(*) AS staged_rows,
    count(*) FILTER (content IS NULL) AS blank_rows
FROM required_cells GROUP BY ALL HAVING blank_rows > 0
