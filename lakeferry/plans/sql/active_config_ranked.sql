SELECT
    source_system, source_object_name, pt_file_name,
    row_number() OVER (
        PARTITION BY source_system, source_object_name, pt_file_name
        ORDER BY
            configuration_id, curated_tablename, publish_tablename, domain, sub_domain, primary_key,
            full_or_incremental_load, s3_publish_path, s3_curated_path
    )::INT AS row_num,
    configuration_id, domain, sub_domain, curated_tablename, publish_tablename, primary_key,
    full_or_incremental_load, s3_publish_path, s3_curated_path
FROM (
    SELECT DISTINCT * EXCLUDE (active_flag, file_name), file_name AS pt_file_name
    FROM load_config
    WHERE active_flag = 'A' AND source_system IS NOT NULL
)
