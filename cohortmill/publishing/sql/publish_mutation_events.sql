WITH
-- include publishing/roster
SELECT change_set_id, entrez_gene_id, chr, start_position, end_position, reference_allele,
    mutation_type, mutation_event_id, min(tumor_seq_allele1) AS tumor_seq_allele,
    'MUTATED' AS protein_change, min(COLUMNS('^(ncbi_build|strand|variant_type)$')),
    min(dbsnp_rs) AS db_snp_rs, min(dbsnp_val_status) AS db_snp_val_status,
    min(other['oncotator_refseq_mrna_id']) AS refseq_mrna_id,
    min(other['oncotator_codon_change']) AS codon_change,
    min(other['oncotator_uniprot_accession']) AS uniprot_accession,
    min(TRY_CAST(regexp_extract(other['oncotator_protein_pos_start'], '^[+-]?[0-9]+$') AS INTEGER))
        AS protein_pos_start,
    min(TRY_CAST(regexp_extract(other['oncotator_protein_pos_end'], '^[+-]?[0-9]+$') AS INTEGER))
        AS protein_pos_end,
    1 AS canonical_transcript, '' AS keyword
FROM matched_maf GROUP BY ALL
