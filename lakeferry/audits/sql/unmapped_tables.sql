-- uses: pending_files
SELECT
    p.source_system, p.publish_tablename,
    CASE
        WHEN EXISTS (
            SELECT 1 FROM replicate_map r
            WHERE r.source_system = p.source_system AND r.source_table = p.publish_tablename
        ) THEN 'INACTIVE'
        WHEN EXISTS (
            SELECT 1 FROM replicate_map r
            WHERE r.source_system = p.source_system AND r.data_load_flag = 'A'
                AND lower(trim(r.source_table, ' ')) = lower(trim(p.publish_tablename, ' '))
        ) THEN 'MISSPELT'
        ELSE 'ABSENT'
    END AS cause,
    count(DISTINCT p.file_id) AS files,
    count(DISTINCT p.parent_batch_id) AS batches,
    min(p.parent_batch_id) AS first_batch
FROM pending_files p
ANTI JOIN replicate_map a
    ON a.source_system = p.source_system AND a.source_table = p.publish_tablename AND a.data_load_flag = 'A'
GROUP BY p.source_system, p.publish_tablename
