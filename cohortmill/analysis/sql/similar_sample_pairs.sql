WITH
-- include publishing/roster
,
-- include analysis/sample_links
SELECT a.study AS study_a, a.id AS sample_a, b.study AS study_b, b.id AS sample_b, shared_variants,
    shared_variants / either AS jaccard
FROM sample_links WHERE a < b
