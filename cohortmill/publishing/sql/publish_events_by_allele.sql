WITH
-- include publishing/roster
SELECT * EXCLUDE (turn, reference_allele, maf_rows),
    row_number() OVER (ORDER BY turn, entrez_gene_id NULLS FIRST, chr, start_position NULLS FIRST,
        end_position NULLS FIRST, protein_change, tumor_seq_allele, mutation_type)
        AS mutation_event_id,
    reference_allele, maf_rows
FROM (
    SELECT turn, change_set_id, entrez_gene_id, chr, start_position, end_position,
        hgvsp_short AS protein_change,
        if(tumor_seq_allele1 NOT IN ('', m.reference_allele), tumor_seq_allele1, tumor_seq_allele2)
            AS tumor_seq_allele,
        mutation_type, min(m.reference_allele) AS reference_allele, count(*) AS maf_rows
    FROM matched_maf m GROUP BY ALL
)
