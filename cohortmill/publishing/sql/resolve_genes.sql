SELECT hugo_symbol, r.entrez_gene_id, g.entrez_gene_id AS matched_gene_id,
    CASE
        WHEN g.entrez_gene_id = r.entrez_gene_id
            THEN if(hugo_gene_symbol = hugo_symbol, 'both', 'id')
        ELSE if(g.entrez_gene_id IS NULL, 'none', 'symbol')
    END AS matched_by,
    count(g.entrez_gene_id) OVER (PARTITION BY hugo_symbol, r.entrez_gene_id) AS matches, maf_rows
FROM (SELECT hugo_symbol, entrez_gene_id, count(*) AS maf_rows FROM staged_maf GROUP BY ALL) r
LEFT JOIN gene g ON hugo_gene_symbol = hugo_symbol OR g.entrez_gene_id = r.entrez_gene_id
