WITH
-- include publishing/roster
, outcomes AS (
    SELECT study, patient_id,
        list(DISTINCT attr_value) FILTER (attr_id = 'OS_MONTHS') AS times,
        list(DISTINCT attr_value) FILTER (attr_id = 'OS_STATUS') AS statuses,
        TRY_CAST(regexp_extract(times[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            AS DOUBLE) AS months
    FROM patient_values WHERE attr_value IS NOT NULL GROUP BY study, patient_id
),
steps AS (
    SELECT study AS cancer_study_identifier, months,
        (sum(count(*)) OVER (PARTITION BY study ORDER BY months DESC))::BIGINT AS at_risk,
        count(*) FILTER (statuses = ['1:DECEASED']) AS deaths,
        count(*) FILTER (statuses = ['0:LIVING']) AS censored
    FROM outcomes
    WHERE len(times) = 1 AND isfinite(months) AND months >= 0
        AND statuses IN (['1:DECEASED'], ['0:LIVING'])
    GROUP BY study, months
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY cancer_study_identifier ORDER BY months)
    AS survival
FROM steps
