SELECT f.source_system, j.batch_id, f.file_id, j.data_source, count(DISTINCT c.publish_tablename) AS reloaded_tables
FROM file_log f
JOIN ingestion_log j ON j.file_id = f.file_id AND j.batch_id = f.parent_batch_id
JOIN load_config c ON c.source_system = f.source_system AND c.source_object_name = f.pattern_name
WHERE c.active_flag = 'A'
    AND j.published_status = 'SUCCESS'
    AND trim(j.curated_status, ' ') = 'SUCCESS'
    AND trim(j.target_status, ' ') IS DISTINCT FROM 'SUCCESS'
    AND j.data_source IS DISTINCT FROM f.source_system
GROUP BY ALL
