SELECT
    f.file_id, f.parent_batch_id AS batch_id, f.source_system, f.pattern_name,
    CASE
        WHEN f.parent_batch_id IS NULL OR f.source_system IS NULL THEN 'NO_SCOPE'
        WHEN count(j.file_id) = 0 THEN 'NOT_JOURNALLED'
        WHEN count(*) FILTER (j.published) = 0 THEN 'NOT_PUBLISHED'
        WHEN count(*) FILTER (j.published AND j.curated) = 0 THEN 'NOT_CURATED'
        WHEN bool_and(j.replicated) FILTER (j.published AND j.curated) THEN 'REPLICATED'
        WHEN NOT EXISTS (
            SELECT 1 FROM load_config c
            WHERE c.active_flag = 'A' AND c.source_system = f.source_system AND c.source_object_name = f.pattern_name
        ) THEN 'NO_ACTIVE_CONFIG'
        ELSE 'PENDING'
    END AS reason
FROM file_log f
LEFT JOIN (
    SELECT
        file_id, batch_id,
        published_status = 'SUCCESS' AS published,
        trim(curated_status, ' ') = 'SUCCESS' AS curated,
        trim(target_status, ' ') IS NOT DISTINCT FROM 'SUCCESS' AS replicated
    FROM ingestion_log
) j ON j.file_id = f.file_id AND j.batch_id = f.parent_batch_id
GROUP BY f.file_id, f.parent_batch_id, f.source_system, f.pattern_name
