-- However the log is cut into batches, the stream ends where the batch job does.
-- include publishing/publish_attribute_meta
