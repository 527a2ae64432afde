SELECT cancer_study_identifier, hugo_symbol, count(*) AS maf_rows,
    count(DISTINCT tumor_sample_barcode) AS mutated_samples
FROM staged_maf JOIN staged_meta USING (stage_meta_id)
WHERE genetic_alteration_type = 'MUTATION_EXTENDED' AND cancer_study_identifier != ''
    AND hugo_symbol != '' AND tumor_sample_barcode != ''
GROUP BY ALL
