-- Common table expressions for the entries of the descriptors' tags files.
stripped AS (
    SELECT meta_path, coalesce(props['cancer_study_identifier'], '') AS cancer_study_identifier,
        line_no, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS entry,
        starts_with(entry, '- ') AS is_item, NOT is_item AND contains(entry, ':') AS is_pair,
        length(regexp_extract(text, '^ *')) + is_item::INTEGER AS indent
    FROM descriptors JOIN lines ON file_path = paths['tags_file']
),
entries AS (
    SELECT *,
        if(is_pair, regexp_replace(split_part(entry, ':', 1), '[[:space:]]+$', ''), NULL) AS tag,
        nullif(regexp_replace(entry, '^(- |[^:]*:)[[:space:]]*', ''), '') AS tag_value
    FROM stripped WHERE entry != '' AND NOT starts_with(entry, '#')
),
headings AS (
    SELECT meta_path, line_no, tag, (
        SELECT min(e.line_no) FROM entries e
        WHERE e.meta_path = h.meta_path AND e.line_no > h.line_no AND e.indent <= h.indent
    ) AS closed_at
    FROM entries h WHERE is_pair AND tag_value IS NULL
),
outline_entries AS (
    SELECT meta_path, cancer_study_identifier, tag, tag_value, line_no, (
        SELECT string_agg(h.tag, '/' ORDER BY h.line_no) FROM headings h
        WHERE h.meta_path = e.meta_path AND h.line_no < e.line_no
            AND (closed_at IS NULL OR e.line_no < closed_at)
    ) AS section
    FROM entries e
)
