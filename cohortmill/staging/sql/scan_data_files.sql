WITH
-- include staging/uploaded_files
SELECT data_path, total_lines, total_lines - count(line_no) AS skipped_lines,
    coalesce(len(header), 0) AS header_cells,
    count(*) FILTER (NOT is_header) AS data_rows,
    count(*) FILTER (len(cells) < len(header)) AS short_rows,
    count(*) FILTER (len(cells) > len(header)) AS long_rows,
    data_rows - count(DISTINCT cells) FILTER (NOT is_header) AS repeated_rows
FROM files LEFT JOIN kept_lines USING (data_path)
WHERE data_path IN (
    SELECT data_path FROM descriptors
    WHERE genetic_alteration_type != 'CANCER_TYPE' OR datatype != 'CANCER_TYPE')
GROUP BY data_path, total_lines, header
