WITH
-- include publishing/roster
, texts AS (
    SELECT study, patient_id,
        list(DISTINCT attr_value) FILTER (attr_id = 'OS_MONTHS') AS times,
        list(DISTINCT attr_value) FILTER (attr_id = 'OS_STATUS') AS statuses
    FROM patient_values SEMI JOIN samples USING (study, patient_id)
    WHERE attr_value IS NOT NULL GROUP BY ALL
),
followed AS (
    SELECT study, patient_id, statuses[1] = '1:DECEASED' AS died,
        TRY_CAST(regexp_extract(times[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            AS DOUBLE) AS months
    FROM texts
    WHERE len(times) = 1 AND statuses IN (['1:DECEASED'], ['0:LIVING'])
        AND months >= 0 AND isfinite(months)
),
mutated AS (
    SELECT DISTINCT study, hugo_symbol, patient_id, died, months
    FROM non_silent_calls JOIN samples USING (study, sample_id)
    JOIN followed USING (study, patient_id)
),
risk_sets AS (
    SELECT study, t, count(*) AS n, count(*) FILTER (died AND months = t) AS d
    FROM (SELECT DISTINCT study, months AS t FROM followed) JOIN followed USING (study)
    WHERE months >= t GROUP BY ALL
),
sums AS (
    SELECT study, hugo_symbol, sum(d * s) AS expected_deaths,
        coalesce(sum(d * s * (1 - s) * (n - d) / (n - 1)) FILTER (n > 1), 0) AS variance
    FROM (
        SELECT study, hugo_symbol, t, n, d, count(*) / n AS s
        FROM mutated JOIN risk_sets USING (study) WHERE months >= t GROUP BY 1, 2, 3, 4, 5
    )
    GROUP BY ALL
),
tested AS (
    SELECT *, (SELECT count(*) FROM followed WHERE study = g.study) - mutated_patients
            AS other_patients,
        pow(observed_deaths - expected_deaths, 2) / nullif(variance, 0) AS statistic
    FROM (
        SELECT study, hugo_symbol, count(*) AS mutated_patients,
            count(*) FILTER (died) AS observed_deaths
        FROM mutated GROUP BY ALL
    ) g
    JOIN sums USING (study, hugo_symbol)
)
SELECT study AS cancer_study_identifier, * EXCLUDE (study, statistic),
    if(statistic < 1e-9, 0, statistic) AS chi_square
FROM tested WHERE mutated_patients >= 3 AND other_patients >= 3
