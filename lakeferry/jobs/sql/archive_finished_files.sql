WITH finished AS (
    SELECT file_id, batch_id, true AS moves FROM ingestion_log WHERE batch_id < 'B20240322'
    GROUP BY file_id, batch_id HAVING bool_and(trim(target_status, ' ') IS NOT DISTINCT FROM 'SUCCESS')
), logged AS (
    SELECT 'file_log' AS table_name, parent_batch_id AS batch_id, file_id FROM file_log
    UNION ALL SELECT 'ingestion_log', batch_id, file_id FROM ingestion_log
    UNION ALL SELECT 'load_results', batch_id, file_id FROM load_results
)
SELECT table_name, batch_id, count(*) - count(moves) AS kept_rows, count(moves) AS archived_rows,
       count(DISTINCT file_id) FILTER (moves) AS archived_files
FROM logged LEFT JOIN finished USING (file_id, batch_id)
GROUP BY table_name, batch_id
