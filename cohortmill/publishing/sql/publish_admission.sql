WITH
-- include publishing/roster
, touches AS (
    SELECT change_set_id, cancer_study_identifier, count(*) AS descriptors,
        count(*) FILTER (map_contains(other, 'type_of_cancer')) AS declarations
    FROM staged_meta WHERE cancer_study_identifier != '' GROUP BY ALL
)
SELECT t.change_set_id, t.cancer_study_identifier, q.turn AS queue_position, descriptors,
    t.declarations,
    CASE
        WHEN q.turn IS NULL THEN 'unfinished'
        WHEN s.since = q.turn THEN 'introduced'
        WHEN s.since < q.turn THEN if(t.declarations > 0, 'already_published', 'addition')
        ELSE if(t.declarations > 1, 'declared_twice', 'unknown_study')
    END AS outcome
FROM touches t
LEFT JOIN queue q USING (change_set_id)
LEFT JOIN studies s USING (cancer_study_identifier)
