SELECT
    source_system, batch_id, file_id, run_id,
    if(count(DISTINCT status) OVER file > 1, 'FAILED', status) AS target_status,
    target_table AS target_location,
    publish_count AS target_record_count,
    if(target_status = 'FAILED', 'File processing failed', message) AS target_message,
    max(finished_at) OVER file AS finished_at
FROM (
    SELECT * FROM load_results QUALIFY run_id = max(run_id) OVER (PARTITION BY source_system, batch_id, file_id)
)
WINDOW file AS (PARTITION BY source_system, batch_id, file_id)
QUALIFY row_number() OVER (
    PARTITION BY source_system, batch_id, file_id ORDER BY conf_id, target_table, message, publish_count
) = 1
