WITH
-- include staging/uploaded_files
SELECT meta_path, texts['patient_id'] AS patient_id, wholes['start_date'] AS start_date,
    wholes['stop_date'] AS stop_date, texts['event_type'] AS event_type,
    texts['sample_id'] AS sample_id, texts['style_shape'] AS style_shape,
    texts['style_color'] AS style_color,
    coalesce(array_to_string([
        name || '=' || texts[name] FOR name IN list_sort(map_keys(texts))
        IF name NOT IN ('patient_id', 'start_date', 'stop_date', 'event_type', 'sample_id',
            'style_shape', 'style_color')
    ], chr(9)), '') AS other
FROM records WHERE staging_table = 'timeline'
