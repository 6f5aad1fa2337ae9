SELECT DISTINCT
    f.source_system, j.batch_id, f.file_id,
    regexp_extract(trim(f.file_name, ' '), '^[^.]*') AS file_stem,
    regexp_replace(j.published_location, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS published_location
FROM file_log f
JOIN ingestion_log j ON j.file_id = f.file_id AND j.batch_id = f.parent_batch_id
WHERE j.published_status = 'SUCCESS'
