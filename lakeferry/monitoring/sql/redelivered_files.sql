SELECT
    source_system,
    translate(trim(file_name, ' ' || chr(9)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key,
    count(DISTINCT f.file_id) AS deliveries,
    count(DISTINCT f.parent_batch_id) AS batches,
    count(DISTINCT f.file_id) FILTER (trim(j.target_status, ' ') = 'SUCCESS') AS replicated,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM file_log f
LEFT JOIN ingestion_log j ON j.file_id = f.file_id AND j.batch_id = f.parent_batch_id
WHERE source_system IS NOT NULL AND file_name IS NOT NULL
GROUP BY ALL
HAVING deliveries >= 2
