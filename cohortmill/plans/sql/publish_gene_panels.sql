WITH
-- include plans/imported_roster
, links AS (
    SELECT c.cancer_study_identifier, label AS profile_stable_id, patient_stable_id,
        sample_stable_id, sample_type, c.change_set_id, nullif(cell, 'NA') AS panel
    FROM live_cells c
    JOIN sample_names s ON s.study = c.study AND sample_stable_id = first_id AND since <= c.turn
    JOIN profiles p ON p.study = c.study AND p.stable_id = label AND p.turn <= c.turn
    WHERE staging_table = 'gene_panel'
    QUALIFY c.turn = max(c.turn) OVER (PARTITION BY sample_key, label)
)
SELECT * EXCLUDE (panel), min(panel) AS panel_id, count(DISTINCT panel) AS panels
FROM links GROUP BY ALL
