SELECT
    run_id,
    lacking = '' AS accepted,
    lacking AS missing,
    CASE WHEN accepted THEN if(environment = 'prod', 'BASE', 'BASE_' || upper(environment)) END AS target_db,
    CASE WHEN accepted THEN (
        SELECT count(DISTINCT f.file_id) FROM file_log f
        WHERE f.source_system = r.source_system AND f.parent_batch_id = r.batch_id
    ) END AS files_in_scope
FROM (
    SELECT *, concat_ws(
        ',',
        if(batch_id IS NULL, 'batch_id', NULL),
        if(source_system IS NULL, 'source_system', NULL),
        if(process_name IS NULL, 'process_name', NULL),
        if(vendor_bucket IS NULL, 'vendor_bucket', NULL),
        if(publish_bucket IS NULL, 'publish_bucket', NULL),
        if(environment IS NULL, 'environment', NULL),
        if(secret_name IS NULL, 'secret_name', NULL)
    ) AS lacking
    FROM workflow_runs
) r
