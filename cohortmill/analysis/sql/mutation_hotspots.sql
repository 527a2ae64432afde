WITH
-- include publishing/roster
, hits AS (
    SELECT DISTINCT hugo_symbol, hgvsp_short, study, sample_id,
        regexp_extract(hgvsp_short, '^p\.[A-Z]([0-9]+)', 1) AS digits,
        TRY_CAST(digits AS INTEGER) AS protein_position
    FROM non_silent_calls WHERE length(digits) BETWEEN 1 AND 9
)
SELECT hugo_symbol, protein_position, count(DISTINCT (study, sample_id)) AS samples,
    count(DISTINCT study) AS studies,
    first(hgvsp_short ORDER BY sharers DESC, hgvsp_short) AS top_change,
    max(sharers) AS top_change_samples
FROM (SELECT *, count(*) OVER (PARTITION BY hugo_symbol, hgvsp_short) AS sharers FROM hits)
GROUP BY 1, 2 HAVING samples >= 3
