WITH
-- include publishing/roster
, matches AS (
    SELECT r.*, g.entrez_gene_id AS matched_gene_id
    FROM (SELECT DISTINCT hugo_symbol, entrez_gene_id FROM staged_gene_values) r
    LEFT JOIN gene g ON g.hugo_gene_symbol = r.hugo_symbol OR g.entrez_gene_id = r.entrez_gene_id
)
SELECT d.change_set_id, d.cancer_study_identifier, stable_id AS profile_stable_id,
    patient_id AS patient_stable_id, v.sample_id AS sample_stable_id, sample_type,
    genetic_profile_id, sample_key AS sample_id, matched_gene_id AS entrez_gene_id, v.hugo_symbol,
    if(isfinite(gene_value), gene_value, NULL) AS gene_value
FROM staged_gene_values v
JOIN live d USING (stage_meta_id)
JOIN profiles p USING (study, stable_id, genetic_alteration_type, datatype)
JOIN samples s USING (study, sample_id)
JOIN matches m ON m.hugo_symbol IS NOT DISTINCT FROM v.hugo_symbol
    AND m.entrez_gene_id IS NOT DISTINCT FROM v.entrez_gene_id
WHERE p.turn <= d.turn AND s.since <= d.turn
