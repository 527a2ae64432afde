variants AS (
    SELECT *, count(*) OVER (PARTITION BY owner) AS size
    FROM (
        SELECT DISTINCT {'study': study, 'id': sample_id} AS owner,
            (chromosome, start_position, reference_allele, tumor_seq_allele2) AS site
        FROM live_maf WHERE sample_id != '' AND start_position IS NOT NULL
    )
    QUALIFY size >= 5
),
sample_links AS (
    SELECT a.owner AS a, b.owner AS b, b.size, count(*) AS shared_variants,
        a.size + b.size - shared_variants AS either
    FROM variants a JOIN variants b USING (site)
    GROUP BY a.owner, b.owner, a.size, b.size
    HAVING 5 * shared_variants >= 3 * either
)
