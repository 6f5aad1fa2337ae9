-- uses: newest_outcomes
SELECT
    j.file_id, j.batch_id, j.data_source,
    if(o.file_id IS NULL, j.target_status, o.target_status) AS target_status,
    if(o.file_id IS NULL, j.target_location, o.target_location) AS target_location,
    if(o.file_id IS NULL, j.target_record_count, o.target_record_count) AS target_record_count,
    if(o.file_id IS NULL, j.target_message, o.target_message) AS target_message
FROM ingestion_log j
LEFT JOIN newest_outcomes o ON o.source_system = j.data_source AND o.batch_id = j.batch_id AND o.file_id = j.file_id
