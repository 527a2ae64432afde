-- Common table expressions for the descriptors, data files and cells of study_files.
lines AS (
    SELECT file_path, line_no,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place,
        regexp_replace(if(place = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$',
            '')
            AS text
    FROM study_files
),
properties AS (
    SELECT file_path AS meta_path,
        regexp_replace(left(text, strpos(text, ':') - 1), '^[[:space:]]+|[[:space:]]+$', '', 'g')
            AS meta_key,
        regexp_replace(
            arg_max(substr(text, strpos(text, ':') + 1), line_no), '^[[:space:]]+|[[:space:]]+$',
                '', 'g'
        ) AS meta_value
    FROM lines
    WHERE contains(text, ':')
        AND regexp_full_match(file_path, '[^/]*/[^/]*/(meta_|case_lists/)[^/]*')
    GROUP BY 1, 2
),
named_paths AS (
    SELECT *, if(meta_value = '', '', list_reduce(
        string_split(meta_path || '/../' || meta_value, '/'),
        lambda path, step: CASE
            WHEN step IN ('', '.') THEN path
            WHEN step = '..' AND path != '' THEN regexp_replace(path, '/?[^/]*$', '')
            ELSE ltrim(path || '/' || step, '/')
        END)) AS named_path
    FROM properties
),
descriptors AS (
    SELECT meta_path,
        split_part(meta_path, '/', 1) AS upload,
        upload || '/' || split_part(meta_path, '/', 2) AS folder,
        props, paths,
        coalesce(props['genetic_alteration_type'], '') AS genetic_alteration_type,
        coalesce(props['datatype'], '') AS datatype,
        coalesce(paths['data_filename'], '') AS data_path
    FROM (
        SELECT meta_path,
            map_from_entries(list((meta_key, meta_value))) AS props,
            map_from_entries(list((meta_key, named_path))) AS paths
        FROM named_paths GROUP BY meta_path
    )
),
listed_types(alterations, datatypes, layout, staging_table) AS (VALUES
    (['CANCER_TYPE'], ['CANCER_TYPE'], 'headerless', 'cancer_type'),
    (['CLINICAL'], ['PATIENT_ATTRIBUTES'], 'clinical', 'patient_attributes'),
    (['CLINICAL'], ['PATIENT_ATTRIBUTES'], 'clinical', 'patient_values'),
    (['CLINICAL'], ['SAMPLE_ATTRIBUTES'], 'clinical', 'sample_attributes'),
    (['CLINICAL'], ['SAMPLE_ATTRIBUTES'], 'clinical', 'sample_values'),
    (['CLINICAL'], ['TIMELINE'], 'record', 'timeline'),
    (['PROTEIN_LEVEL'], ['LOG2-VALUE', 'Z-SCORE', 'CONTINUOUS'], 'sparse_matrix', 'protein_level'),
    (['COPY_NUMBER_ALTERATION'], ['DISCRETE'], 'gene_matrix', 'cna_discrete'),
    (['COPY_NUMBER_ALTERATION'], ['DISCRETE_LONG'], 'record', 'cna_discrete'),
    (['COPY_NUMBER_ALTERATION'], ['CONTINUOUS', 'LOG2-VALUE'], 'gene_matrix', 'cna_continuous'),
    (['COPY_NUMBER_ALTERATION'], ['SEG'], 'record', 'cna_segments'),
    (['MRNA_EXPRESSION'], ['CONTINUOUS', 'Z-SCORE'], 'gene_matrix', 'mrna_expression'),
    (['METHYLATION'], ['CONTINUOUS'], 'gene_matrix', 'mrna_expression'),
    (['MUTATION_EXTENDED', 'MUTATION_UNCALLED'], ['MAF'], 'record', 'maf'),
    (['GENE_PANEL_MATRIX'], ['GENE_PANEL_MATRIX'], 'full_matrix', 'gene_panel'),
    (['STRUCTURAL_VARIANT'], ['SV'], 'record', 'structural_variant'),
    (['GISTIC_GENES_AMP', 'GISTIC_GENES_DEL'], ['Q-VALUE'], 'record', 'gistic'),
    (['MUTSIG'], ['Q-VALUE'], 'record', 'mutsig'),
    (['GENESET_SCORE'], ['GSVA-SCORE', 'P-VALUE'], 'full_matrix', 'geneset'),
    (['GENERIC_ASSAY'], ['LIMIT-VALUE', 'BINARY', 'CATEGORICAL'], 'sparse_matrix', 'generic_assay')
),
kept_lines AS (
    SELECT file_path AS data_path, line_no, string_split(text, chr(9)) AS cells,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1 AS is_header
    FROM lines WHERE text != '' AND NOT starts_with(text, '#')
),
files AS (
    SELECT data_path, total_lines, opening, cells AS header,
        list_transform(header, lambda cell: replace(lower(cell), '.', '_')) AS names,
        list_transform(opening, lambda line, i:
            string_split(trim(if(i < 5, ltrim(line, '#'), line), ' '), chr(9))) AS grid
    FROM (
        SELECT file_path AS data_path, count(*) AS total_lines,
            list(text ORDER BY place) FILTER (place <= 5) AS opening
        FROM lines GROUP BY file_path
    )
    LEFT JOIN (FROM kept_lines WHERE is_header) USING (data_path)
),
routed AS (
    SELECT d.*, t.layout, t.staging_table, f.header, f.grid,
        list_transform(f.names, lambda name, i:
            if(t.staging_table = 'mutsig' AND f.header[i] = 'N', 'n_total', name)) AS record_names,
        CASE
            WHEN t.layout IS NULL THEN 'unsupported'
            WHEN f.total_lines IS NULL THEN 'absent'
            WHEN t.layout = 'record' AND list_unique(record_names) < len(f.header) THEN 'faulty'
            WHEN t.layout = 'gene_matrix' AND NOT list_contains(f.header, 'Hugo_Symbol')
                THEN 'faulty'
            WHEN t.layout = 'clinical' AND (
                len(f.opening) < 5 OR list_contains([trim(line, ' ') FOR line IN f.opening], '')
                OR list_unique(list_transform(f.grid, lambda line: len(line))) > 1
                OR NOT list_contains(f.header, 'PATIENT_ID')) THEN 'faulty'
            ELSE 'ok'
        END AS outcome
    FROM descriptors d
    LEFT JOIN listed_types t ON list_contains(t.alterations, d.genetic_alteration_type)
        AND list_contains(t.datatypes, d.datatype)
    LEFT JOIN files f ON f.data_path = d.data_path
    WHERE d.data_path != '' AND d.genetic_alteration_type != ''
),
-- Each row of each file that can be read as records, as maps from column name to typed value.
record_cells AS (
    SELECT *, TRY_CAST(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT) AS whole,
        regexp_extract(cell, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS digits
    FROM (
        SELECT data_path, is_mutsig, line_no, unnest(names) AS name,
            nullif(nullif(unnest(list_resize(cells, len(names))), 'NA'), '') AS cell
        FROM (
            SELECT data_path, names, false AS is_mutsig FROM files
            UNION SELECT data_path, record_names, true FROM routed WHERE staging_table = 'mutsig'
        )
        JOIN kept_lines USING (data_path)
        WHERE NOT is_header AND list_unique(names) = len(names)
    )
),
record_rows AS (
    SELECT data_path, is_mutsig, line_no,
        map_from_entries(list((name, cell))) AS texts,
        map_from_entries(list((name, whole))) AS wholes,
        map_from_entries(list((name, TRY_CAST(whole AS UINTEGER)::BIGINT))) AS unsigned,
        map_from_entries(list((name,
            if(isfinite(TRY_CAST(digits AS FLOAT)), TRY_CAST(digits AS FLOAT), NULL)))) AS floats,
        map_from_entries(list((name,
            if(isfinite(TRY_CAST(digits AS DOUBLE)), TRY_CAST(digits AS DOUBLE), NULL)))) AS doubles
    FROM record_cells GROUP BY ALL
),
records AS (
    FROM routed JOIN record_rows USING (data_path)
    WHERE layout = 'record' AND is_mutsig = (staging_table = 'mutsig')
),
matrices AS (
    SELECT *,
        CASE layout WHEN 'clinical' THEN ['PATIENT_ID', 'SAMPLE_ID']
            WHEN 'gene_matrix' THEN ['Hugo_Symbol', 'Entrez_Gene_Id'] END AS id_names,
        coalesce(list_transform(id_names, lambda name:
            len(header) + 1 - list_position(list_reverse(header), name)), [1]) AS id_places
    FROM routed
    WHERE outcome = 'ok' AND (layout LIKE '%matrix' OR staging_table LIKE '%values')
),
observations AS (
    SELECT *, nullif(column_name, '') AS label, nullif(cell_text, '') AS cell,
        TRY_CAST(regexp_extract(second_id, '^[+-]?[0-9]+$') AS BIGINT) AS entrez_gene_id,
        TRY_CAST(regexp_extract(cell, '^[+-]?[0-9]+$') AS TINYINT) AS as_tinyint,
        regexp_extract(cell, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS digits,
        if(isfinite(TRY_CAST(digits AS FLOAT)), TRY_CAST(digits AS FLOAT), NULL) AS as_float,
        if(isfinite(TRY_CAST(digits AS DOUBLE)), TRY_CAST(digits AS DOUBLE), NULL) AS as_double
    FROM (
        SELECT meta_path, upload, genetic_alteration_type, datatype, layout, staging_table, line_no,
            id_places, id_names IS NOT NULL AS is_padded,
            nullif(cells[id_places[1]], '') AS first_id,
            nullif(cells[id_places[2]], '') AS second_id,
            generate_subscripts(header, 1)::INTEGER AS column_no,
            unnest(header) AS column_name,
            unnest(list_resize(cells, len(header))) AS cell_text
        FROM matrices JOIN kept_lines USING (data_path) WHERE NOT is_header
    )
    WHERE NOT list_contains(id_places, column_no)
        AND (cell_text IS NOT NULL OR is_padded)
        AND (cell_text IS DISTINCT FROM 'NA' OR layout = 'full_matrix')
        AND (cell_text IS DISTINCT FROM '[Not Available]' OR layout != 'clinical')
),
definitions AS (
    FROM (
        SELECT meta_path, upload, staging_table, nullif(unnest(grid[5]), '') AS attr_id,
            nullif(unnest(grid[1]), '') AS display_name, nullif(unnest(grid[2]), '') AS description,
            nullif(unnest(grid[3]), '') AS attr_type, unnest(grid[4]) AS priority_text,
            TRY_CAST(regexp_extract(priority_text, '^[+-]?[0-9]+$') AS UINTEGER)::BIGINT AS priority
        FROM routed WHERE outcome = 'ok' AND staging_table LIKE '%attributes'
    )
    WHERE attr_id IS NULL OR attr_id NOT IN ('PATIENT_ID', 'SAMPLE_ID')
),
finished_uploads AS (
    SELECT upload FROM descriptors EXCEPT SELECT upload FROM routed WHERE outcome != 'ok'
),
stored_rows AS (
    FROM (
        SELECT upload, meta_path, 'meta' AS staging_table FROM descriptors
        UNION ALL SELECT upload, meta_path, staging_table FROM observations
        UNION ALL SELECT upload, meta_path, staging_table FROM definitions
        UNION ALL SELECT upload, meta_path, staging_table
            FROM routed JOIN kept_lines USING (data_path)
            WHERE layout = 'headerless' OR layout = 'record' AND NOT is_header
    )
    SEMI JOIN finished_uploads USING (upload)
)
