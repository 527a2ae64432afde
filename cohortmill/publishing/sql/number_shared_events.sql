WITH
-- include publishing/roster
SELECT entrez_gene_id, chr, start_position, end_position, reference_allele, mutation_type,
    row_number() OVER (ORDER BY min(mutation_event_id)) AS event_id,
    arg_min(change_set_id, turn) AS first_change_set_id, count(DISTINCT turn) AS change_sets
FROM matched_maf GROUP BY 1, 2, 3, 4, 5, 6
