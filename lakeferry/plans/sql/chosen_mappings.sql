SELECT
    source_system, source_table, target_schema, target_table, partition_column AS data_src_nm, source_columns,
    CASE
        WHEN truncate_load_flag IS NULL THEN 'INVALID'
        WHEN truncate_load_flag IN ('Y', 'y') THEN 'FULL'
        WHEN del_flg IS NULL THEN 'INVALID'
        WHEN del_flg IN ('Y', 'y') THEN 'INCR_PURGE'
        ELSE 'INCR'
    END AS load_mode
FROM replicate_map
WHERE data_load_flag = 'A' AND source_system IS NOT NULL AND source_table IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_system, source_table
    ORDER BY
        target_schema, target_table, partition_column, source_schema, target_kind, s3_location, sub_domain,
        truncate_load_flag, conditions, frequency, overwrite_flag, deepcopy_flag, source_columns, del_flg
) = 1
