WITH RECURSIVE
-- include publishing/roster
,
-- include analysis/type_paths
SELECT *, (ancestor, type_of_cancer) IN (SELECT (type_of_cancer, ancestor) FROM paths) AS in_cycle
FROM paths
