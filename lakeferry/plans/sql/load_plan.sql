-- uses: pending_files, chosen_mappings
SELECT
    p.source_system, p.parent_batch_id AS batch_id, p.publish_tablename, m.target_table, m.data_src_nm,
    coalesce(m.load_mode, 'UNMAPPED') AS load_mode,
    count(*) AS pending_rows,
    count(DISTINCT p.file_id) AS files,
    coalesce(
        list_sort(list(DISTINCT p.src_curated_tablename) FILTER (p.src_curated_tablename IS NOT NULL)), []
    ) AS curated_tables
FROM pending_files p
LEFT JOIN chosen_mappings m ON m.source_system = p.source_system AND m.source_table = p.publish_tablename
GROUP BY ALL
