-- Without detail, which is a message to the reader.
WITH
-- include staging/uploaded_files
, record_numbers(staging_table, pattern, kind) AS (VALUES
    ('timeline', 'start_date|stop_date', 'bigint'),
    ('cna_discrete', 'entrez_gene_id', 'bigint'),
    ('cna_discrete', 'value', 'tinyint'),
    ('cna_segments', 'loc_start|loc_end', 'unsigned'),
    ('cna_segments', 'num_mark', 'int'),
    ('cna_segments', 'seg_mean', 'float'),
    ('maf', 'entrez_gene_id', 'bigint'),
    ('maf', '(start|end)_position', 'unsigned'),
    ('maf', '[tn]_(alt|ref)_count', 'int'),
    ('structural_variant', 'site[12]_entrez_gene_id', 'bigint'),
    ('structural_variant', 'site[12]_(region_number|position)|sv_length', 'unsigned'),
    ('structural_variant', '(tumor|normal)_((split_|paired_end_)?read|variant)_count', 'unsigned'),
    ('gistic', 'peak_start|peak_end', 'unsigned'),
    ('gistic', 'amp', 'float'),
    ('gistic', 'q_value', 'double'),
    ('mutsig', 'rank|n|n_total', 'unsigned'),
    ('mutsig', 'p|q', 'double')
),
bad_cells AS (
    SELECT meta_path, staging_table FROM definitions
    WHERE priority_text NOT IN ('', 'NA') AND priority IS NULL
    UNION ALL
    SELECT meta_path, staging_table FROM matrices JOIN kept_lines USING (data_path)
    WHERE layout = 'gene_matrix' AND NOT is_header AND cells[id_places[2]] NOT IN ('', 'NA')
        AND TRY_CAST(regexp_extract(cells[id_places[2]], '^[+-]?[0-9]+$') AS BIGINT) IS NULL
    UNION ALL
    SELECT meta_path, staging_table FROM observations WHERE cell != 'NA' AND (
        staging_table = 'cna_discrete' AND as_tinyint IS NULL
        OR staging_table = 'geneset' AND as_double IS NULL
        OR staging_table IN ('cna_continuous', 'mrna_expression', 'protein_level')
            AND as_float IS NULL)
    UNION ALL
    SELECT meta_path, staging_table
    FROM (SELECT *, unnest(record_names) AS name FROM records)
    JOIN record_numbers USING (staging_table)
    WHERE regexp_full_match(name, pattern) AND texts[name] IS NOT NULL AND CASE kind
        WHEN 'tinyint' THEN TRY_CAST(wholes[name] AS TINYINT)
        WHEN 'int' THEN TRY_CAST(wholes[name] AS INTEGER)
        WHEN 'bigint' THEN wholes[name]
        WHEN 'unsigned' THEN unsigned[name]
        WHEN 'float' THEN floats[name]
        ELSE doubles[name]
    END IS NULL
)
SELECT upload AS change_set_id, meta_path, data_path, coalesce(staging_table, '') AS staging_table,
    outcome AS problem, NULL::BIGINT AS cells
FROM routed WHERE outcome != 'ok'
UNION ALL
SELECT upload, meta_path, data_path, staging_table, 'bad_numbers', count(*)
FROM bad_cells JOIN routed USING (meta_path, staging_table)
    SEMI JOIN finished_uploads USING (upload)
GROUP BY ALL
