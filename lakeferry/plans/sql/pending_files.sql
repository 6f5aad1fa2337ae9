-- uses: active_config_ranked
SELECT
    trim(f.file_name, ' ') AS file_name, f.file_id, f.parent_batch_id,
    trim(c.domain, ' ') AS domain, trim(c.sub_domain, ' ') AS sub_domain, c.source_object_name,
    trim(c.curated_tablename, ' ') AS src_curated_tablename, c.primary_key, c.publish_tablename,
    c.source_system, c.pt_file_name, c.configuration_id, c.full_or_incremental_load, c.row_num,
    c.s3_publish_path, c.s3_curated_path, j.published_location
FROM file_log f
JOIN ingestion_log j ON j.file_id = f.file_id AND j.batch_id = f.parent_batch_id
JOIN active_config_ranked c ON c.source_system = f.source_system AND c.source_object_name = f.pattern_name
WHERE j.published_status = 'SUCCESS'
    AND trim(j.curated_status, ' ') = 'SUCCESS'
    AND trim(j.target_status, ' ') IS DISTINCT FROM 'SUCCESS'
