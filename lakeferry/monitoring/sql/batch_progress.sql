SELECT
    CASE grouping(source_system, batch_id) WHEN 0 THEN 'BATCH' WHEN 1 THEN 'SOURCE' ELSE 'ALL' END AS grain,
    source_system, batch_id,
    count(*) AS files,
    count(*) FILTER (is_journalled) AS journalled,
    count(*) FILTER (is_curated) AS curated,
    count(*) FILTER (is_published) AS published,
    count(*) FILTER (is_replicated) AS replicated,
    count(*) FILTER (has_failed) AS failed
FROM (
    SELECT
        f.source_system, f.parent_batch_id AS batch_id, f.file_id,
        count(j.file_id) > 0 AS is_journalled,
        bool_or(trim(j.curated_status, ' ') = 'SUCCESS') AS is_curated,
        bool_or(j.published_status = 'SUCCESS') AS is_published,
        bool_or(trim(j.target_status, ' ') = 'SUCCESS') AS is_replicated,
        bool_or(trim(j.target_status, ' ') = 'FAILED') AS has_failed
    FROM file_log f
    LEFT JOIN ingestion_log j ON j.file_id = f.file_id AND j.batch_id = f.parent_batch_id
    WHERE f.source_system IS NOT NULL AND f.parent_batch_id IS NOT NULL
    GROUP BY f.source_system, f.parent_batch_id, f.file_id
)
GROUP BY ROLLUP (source_system, batch_id)
