WITH
-- include plans/imported_roster
, listed AS (
    SELECT change_set_id, cancer_study_identifier, genetic_alteration_type,
        list_distinct([nullif(trim(name, ' '), '')
            FOR name IN string_split(texts['genes_in_region'], ',')]) AS symbols,
        texts['chromosome'] AS chromosome, unsigned['peak_start'] AS peak_start,
        unsigned['peak_end'] AS peak_end, doubles['q_value'] AS q_value
    FROM live_records WHERE staging_table = 'gistic'
    UNION ALL BY NAME
    SELECT change_set_id, cancer_study_identifier, genetic_alteration_type,
        [texts['gene']] AS symbols, unsigned['rank'] AS gene_rank, doubles['p'] AS p_value,
        doubles['q'] AS q_value
    FROM live_records WHERE staging_table = 'mutsig'
)
SELECT * EXCLUDE (symbols, hugo_gene_symbol)
FROM (SELECT *, unnest(if(len(symbols) > 0, symbols, [NULL])) AS hugo_symbol FROM listed)
LEFT JOIN gene ON hugo_gene_symbol = hugo_symbol
