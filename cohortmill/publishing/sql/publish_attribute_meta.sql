WITH
-- include publishing/roster
SELECT change_set_id, cancer_study_identifier, attr_id, display_name, description,
    attr_type AS datatype, if(live.datatype = 'PATIENT_ATTRIBUTES', 1, 0) AS patient_attribute,
    priority
FROM staged_attributes JOIN live USING (stage_meta_id)
