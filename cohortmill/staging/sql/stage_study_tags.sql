WITH
-- include staging/uploaded_files
,
-- include staging/outline_entries
FROM outline_entries
UNION ALL BY NAME
SELECT meta_path, coalesce(props['cancer_study_identifier'], '') AS cancer_study_identifier,
    meta_key AS tag,
    unnest(if(meta_key = 'groups',
        list_distinct([nullif(regexp_replace(name, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '')
            FOR name IN string_split(meta_value, ';')]),
        [nullif(meta_value, '')])) AS tag_value
FROM descriptors JOIN properties USING (meta_path)
WHERE map_contains(props, 'type_of_cancer') AND meta_key NOT IN (
    '', 'cancer_study_identifier', 'genetic_alteration_type', 'datatype', 'stable_id',
    'data_filename', 'type_of_cancer', 'name', 'description', 'pmid', 'citation',
    'reference_genome', 'tags_file')
