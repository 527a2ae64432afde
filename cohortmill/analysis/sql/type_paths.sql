links AS (
    SELECT DISTINCT type_of_cancer AS child, parent_type_of_cancer AS parent
    FROM staged_cancer_types JOIN finished USING (stage_meta_id)
    WHERE type_of_cancer != '' AND parent_type_of_cancer != ''
),
paths(type_of_cancer, ancestor, distance) USING KEY (type_of_cancer, ancestor) AS (
    SELECT child, parent, 1 FROM links WHERE child != parent
    UNION ALL
    SELECT DISTINCT p.type_of_cancer, parent, p.distance + 1
    FROM paths p JOIN links ON child = p.ancestor
    ANTI JOIN recurring.paths seen
        ON seen.type_of_cancer = p.type_of_cancer AND seen.ancestor = parent
    WHERE parent != p.type_of_cancer
)
