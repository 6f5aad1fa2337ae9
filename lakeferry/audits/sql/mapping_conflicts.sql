-- uses: chosen_mappings, active_config_ranked
SELECT source_system, source_table, 'AMBIGUOUS' AS finding, target_table, data_src_nm
FROM chosen_mappings m
WHERE 1 < (
    SELECT count(DISTINCT (
        r.target_schema, r.target_table, r.partition_column, r.truncate_load_flag, r.del_flg, r.source_columns
    ))
    FROM replicate_map r
    WHERE r.data_load_flag = 'A' AND r.source_system = m.source_system AND r.source_table = m.source_table
)
UNION ALL
SELECT source_system, source_table, 'SHARED_SLICE', target_table, data_src_nm
FROM chosen_mappings m
WHERE 1 < (
    SELECT count(*) FROM chosen_mappings o WHERE o.target_table = m.target_table AND o.data_src_nm = m.data_src_nm
)
UNION ALL
SELECT source_system, source_table, 'MODE_DISAGREES', target_table, data_src_nm
FROM chosen_mappings m
WHERE EXISTS (
    SELECT 1 FROM active_config_ranked c
    WHERE c.source_system = m.source_system AND c.publish_tablename = m.source_table
        AND c.full_or_incremental_load = CASE m.load_mode WHEN 'FULL' THEN 'I' WHEN 'INVALID' THEN NULL ELSE 'F' END
)
UNION ALL
SELECT source_system, source_table, 'UNUSED', target_table, data_src_nm
FROM chosen_mappings m
WHERE NOT EXISTS (
    SELECT 1 FROM active_config_ranked c
    WHERE c.source_system = m.source_system AND c.publish_tablename = m.source_table
)
