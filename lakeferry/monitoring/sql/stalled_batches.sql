-- uses: pending_files
SELECT
    source_system, batch_id, waiting_files, waiting_since,
    count(run_id) AS runs,
    max(run_id) AS last_run_id,
    last(run_state ORDER BY run_id) AS last_run_state,
    CASE WHEN runs = 0 THEN 'START' WHEN last_run_state = 'COMPLETED' THEN 'INVESTIGATE' ELSE 'RESTART' END AS action
FROM (
    SELECT
        source_system, parent_batch_id AS batch_id,
        count(DISTINCT file_id) AS waiting_files, min(received_at) AS waiting_since
    FROM file_log
    SEMI JOIN pending_files USING (source_system, parent_batch_id, file_id)
    GROUP BY ALL
)
LEFT JOIN (SELECT * FROM workflow_runs WHERE environment = 'prod') USING (source_system, batch_id)
GROUP BY source_system, batch_id, waiting_files, waiting_since
