WITH
-- include staging/uploaded_files
SELECT meta_path,
    texts['sample_id'] AS sample_id,
    texts['sv_status'] AS sv_status,
    texts['site1_hugo_symbol'] AS site1_hugo_symbol,
    texts['site1_ensembl_transcript_id'] AS site1_ensembl_transcript_id,
    wholes['site1_entrez_gene_id'] AS site1_entrez_gene_id,
    unsigned['site1_region_number'] AS site1_region_number,
    texts['site1_region'] AS site1_region,
    texts['site1_chromosome'] AS site1_chromosome,
    texts['site1_contig'] AS site1_contig,
    unsigned['site1_position'] AS site1_position,
    texts['site1_description'] AS site1_description,
    texts['site2_hugo_symbol'] AS site2_hugo_symbol,
    texts['site2_ensembl_transcript_id'] AS site2_ensembl_transcript_id,
    wholes['site2_entrez_gene_id'] AS site2_entrez_gene_id,
    unsigned['site2_region_number'] AS site2_region_number,
    texts['site2_region'] AS site2_region,
    texts['site2_chromosome'] AS site2_chromosome,
    texts['site2_contig'] AS site2_contig,
    unsigned['site2_position'] AS site2_position,
    texts['site2_description'] AS site2_description,
    texts['site2_effect_on_frame'] AS site2_effect_on_frame,
    texts['ncbi_build'] AS ncbi_build,
    texts['class'] AS sv_class,
    unsigned['tumor_split_read_count'] AS tumor_split_read_count,
    unsigned['tumor_paired_end_read_count'] AS tumor_paired_end_read_count,
    texts['event_info'] AS event_info,
    texts['connection_type'] AS connection_type,
    texts['breakpoint_type'] AS breakpoint_type,
    texts['annotation'] AS annotation,
    texts['dna_support'] AS dna_support,
    texts['rna_support'] AS rna_support,
    unsigned['sv_length'] AS sv_length,
    unsigned['normal_read_count'] AS normal_read_count,
    unsigned['tumor_read_count'] AS tumor_read_count,
    unsigned['normal_variant_count'] AS normal_variant_count,
    unsigned['tumor_variant_count'] AS tumor_variant_count,
    unsigned['normal_paired_end_read_count'] AS normal_paired_end_read_count,
    unsigned['normal_split_read_count'] AS normal_split_read_count,
    texts['comments'] AS sv_comments,
    coalesce(array_to_string([
        name || '=' || texts[name] FOR name IN list_sort(map_keys(texts))
        IF name NOT IN (
            'sample_id', 'sv_status', 'site1_hugo_symbol', 'site1_ensembl_transcript_id',
            'site1_entrez_gene_id', 'site1_region_number', 'site1_region', 'site1_chromosome',
            'site1_contig', 'site1_position', 'site1_description', 'site2_hugo_symbol',
            'site2_ensembl_transcript_id', 'site2_entrez_gene_id', 'site2_region_number',
            'site2_region', 'site2_chromosome', 'site2_contig', 'site2_position',
            'site2_description', 'site2_effect_on_frame', 'ncbi_build', 'class',
            'tumor_split_read_count', 'tumor_paired_end_read_count', 'event_info',
            'connection_type', 'breakpoint_type', 'annotation', 'dna_support', 'rna_support',
            'sv_length', 'normal_read_count', 'tumor_read_count', 'normal_variant_count',
            'tumor_variant_count', 'normal_paired_end_read_count', 'normal_split_read_count',
            'comments')
    ], chr(9)), '') AS other
FROM records WHERE staging_table = 'structural_variant'
