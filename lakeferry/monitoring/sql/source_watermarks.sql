-- uses: pending_files
SELECT
    source_system,
    max(parent_batch_id) AS latest_batch,
    max(parent_batch_id) FILTER (first_open IS NULL OR parent_batch_id < first_open) AS complete_through,
    min(first_open) AS first_open_batch,
    count(DISTINCT parent_batch_id) FILTER (waits) AS open_batches,
    count(DISTINCT (file_id, parent_batch_id)) FILTER (waits) AS waiting_files,
    min(received_at) FILTER (waits) AS waiting_since
FROM (
    SELECT *, min(parent_batch_id) FILTER (waits) OVER (PARTITION BY source_system) AS first_open
    FROM file_log
    LEFT JOIN (SELECT DISTINCT source_system, parent_batch_id, file_id, true AS waits FROM pending_files)
        USING (source_system, parent_batch_id, file_id)
)
WHERE source_system IS NOT NULL AND parent_batch_id IS NOT NULL
GROUP BY source_system
