WITH study_files AS (FROM tagged_study_files),
-- include staging/uploaded_files
,
-- include staging/outline_entries
FROM outline_entries
