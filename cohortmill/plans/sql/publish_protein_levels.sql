WITH
-- include plans/imported_roster
, antibody_genes AS (
    SELECT DISTINCT first_id, entrez_gene_id
    FROM (SELECT DISTINCT first_id FROM profiled_cells WHERE staging_table = 'protein_level')
    JOIN gene ON list_contains(string_split(split_part(first_id, '|', 1), ' '), hugo_gene_symbol)
)
SELECT change_set_id, cancer_study_identifier, stable_id AS profile_stable_id, patient_stable_id,
    sample_stable_id, sample_type, first_id AS composite_element_ref,
    nullif(regexp_extract(first_id, '(?s)\|(.*)', 1), '') AS antibody, entrez_gene_id,
    as_float AS protein_value
FROM profiled_cells c
JOIN sample_names s ON s.study = c.study AND sample_stable_id = label AND since <= turn
LEFT JOIN antibody_genes USING (first_id)
WHERE staging_table = 'protein_level'
