SELECT file_path, parts[1] AS upload, parts[1] || '/' || parts[2] AS folder,
    if(len(parts) = 3, 'meta', 'case_list') AS kind,
    count(*) FILTER (contains(line_text, ':')) AS pair_lines, pair_lines > 0 AS usable
FROM (SELECT *, string_split(file_path, '/') AS parts FROM study_files)
WHERE len(parts) = 3 AND starts_with(parts[3], 'meta_') OR len(parts) = 4
    AND parts[3] = 'case_lists'
GROUP BY file_path, parts
