WITH
-- include publishing/roster
, leaders AS (
    SELECT study, hugo_symbol, list(DISTINCT sample_id) AS carriers FROM non_silent_calls
    GROUP BY study, hugo_symbol
    QUALIFY row_number() OVER (PARTITION BY study ORDER BY len(carriers) DESC, hugo_symbol) <= 10
),
cohorts AS (SELECT study, count(DISTINCT sample_id) AS cohort FROM non_silent_calls GROUP BY study)
SELECT study AS cancer_study_identifier, a.hugo_symbol AS gene_a, b.hugo_symbol AS gene_b,
    len(list_intersect(a.carriers, b.carriers)) AS n_both,
    len(a.carriers) - n_both AS n_only_a, len(b.carriers) - n_both AS n_only_b,
    cohort - n_both - n_only_a - n_only_b AS n_neither,
    (n_both + 5e-1) * (n_neither + 5e-1) / ((n_only_a + 5e-1) * (n_only_b + 5e-1)) AS odds_ratio
FROM leaders a JOIN leaders b USING (study) JOIN cohorts USING (study)
WHERE a.hugo_symbol < b.hugo_symbol
