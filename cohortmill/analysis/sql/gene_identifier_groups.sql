WITH RECURSIVE pairs AS (
    FROM (
        SELECT hugo_gene_symbol AS symbol, entrez_gene_id AS id FROM gene
        UNION SELECT hugo_symbol, entrez_gene_id FROM staged_maf
        UNION SELECT hugo_symbol, entrez_gene_id FROM staged_gene_values
    )
    WHERE symbol != '' AND id > 0
),
reach(id, other_id) AS (
    SELECT id, id FROM pairs
    UNION
    SELECT reach.id, b.id FROM reach JOIN pairs a ON a.id = other_id JOIN pairs b USING (symbol)
)
SELECT reach.id AS entrez_gene_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_ids,
    count(DISTINCT symbol) AS group_symbols
FROM reach JOIN pairs ON pairs.id = other_id GROUP BY reach.id
