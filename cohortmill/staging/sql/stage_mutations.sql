WITH
-- include staging/uploaded_files
SELECT meta_path,
    texts['hugo_symbol'] AS hugo_symbol,
    wholes['entrez_gene_id'] AS entrez_gene_id,
    texts['center'] AS center,
    texts['ncbi_build'] AS ncbi_build,
    texts['chromosome'] AS chromosome,
    unsigned['start_position'] AS start_position,
    unsigned['end_position'] AS end_position,
    texts['strand'] AS strand,
    texts['variant_classification'] AS variant_classification,
    texts['variant_type'] AS variant_type,
    texts['reference_allele'] AS reference_allele,
    texts['tumor_seq_allele1'] AS tumor_seq_allele1,
    texts['tumor_seq_allele2'] AS tumor_seq_allele2,
    texts['dbsnp_rs'] AS dbsnp_rs,
    texts['dbsnp_val_status'] AS dbsnp_val_status,
    texts['tumor_sample_barcode'] AS tumor_sample_barcode,
    texts['matched_norm_sample_barcode'] AS matched_norm_sample_barcode,
    texts['match_norm_seq_allele1'] AS match_norm_seq_allele1,
    texts['match_norm_seq_allele2'] AS match_norm_seq_allele2,
    texts['tumor_validation_allele1'] AS tumor_validation_allele1,
    texts['tumor_validation_allele2'] AS tumor_validation_allele2,
    texts['match_norm_validation_allele1'] AS match_norm_validation_allele1,
    texts['match_norm_validation_allele2'] AS match_norm_validation_allele2,
    texts['verification_status'] AS verification_status,
    texts['validation_status'] AS validation_status,
    texts['mutation_status'] AS mutation_status,
    texts['sequencing_phase'] AS sequencing_phase,
    texts['sequence_source'] AS sequence_source,
    texts['validation_method'] AS validation_method,
    texts['score'] AS score,
    texts['bam_file'] AS bam_file,
    texts['sequencer'] AS sequencer,
    texts['hgvsp_short'] AS hgvsp_short,
    TRY_CAST(wholes['t_alt_count'] AS INTEGER) AS t_alt_count,
    TRY_CAST(wholes['t_ref_count'] AS INTEGER) AS t_ref_count,
    TRY_CAST(wholes['n_alt_count'] AS INTEGER) AS n_alt_count,
    TRY_CAST(wholes['n_ref_count'] AS INTEGER) AS n_ref_count,
    coalesce(array_to_string([
        name || '=' || texts[name] FOR name IN list_sort(map_keys(texts))
        IF name NOT IN (
            'hugo_symbol', 'entrez_gene_id', 'center', 'ncbi_build', 'chromosome',
            'start_position', 'end_position', 'strand', 'variant_classification',
            'variant_type', 'reference_allele', 'tumor_seq_allele1', 'tumor_seq_allele2',
            'dbsnp_rs', 'dbsnp_val_status', 'tumor_sample_barcode',
            'matched_norm_sample_barcode', 'match_norm_seq_allele1', 'match_norm_seq_allele2',
            'tumor_validation_allele1', 'tumor_validation_allele2',
            'match_norm_validation_allele1', 'match_norm_validation_allele2',
            'verification_status', 'validation_status', 'mutation_status', 'sequencing_phase',
            'sequence_source', 'validation_method', 'score', 'bam_file', 'sequencer',
            'hgvsp_short', 't_alt_count', 't_ref_count', 'n_alt_count', 'n_ref_count')
    ], chr(9)), '') AS other
FROM records WHERE staging_table = 'maf'
