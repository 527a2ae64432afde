-- Without import_date, which is the time of the run.
WITH
-- include publishing/roster
SELECT cancer_study_identifier, cancer_study_id, change_set_id,
    other['type_of_cancer'] AS type_of_cancer_id, other['name'] AS name,
    other['description'] AS description, 0 AS public, other['pmid'] AS pmid,
    other['groups'] AS groups, other['citation'] AS citation, 1 AS status,
    (SELECT min(reference_genome_id) FROM reference_genome
        WHERE genome_name = other['reference_genome']) AS reference_genome_id
FROM studies
