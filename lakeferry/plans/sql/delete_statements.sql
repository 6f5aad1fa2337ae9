-- uses: load_plan, chosen_mappings
SELECT
    p.source_system, p.batch_id, p.publish_tablename, p.load_mode,
    'BASE_DEV.' || m.target_schema || '.' || m.target_table AS qualified_target,
    'delete from ' || qualified_target || ' where '
    || CASE p.load_mode
        WHEN 'FULL' THEN ''
        WHEN 'INCR' THEN 'batch_id=''' || replace(p.batch_id, '''', '''''') || ''' and '
        ELSE '(del_flg=''1'' or batch_id=''' || replace(p.batch_id, '''', '''''') || ''') and '
    END
    || 'data_src_nm=''' || replace(p.data_src_nm, '''', '''''') || '''' AS delete_sql
FROM load_plan p
JOIN chosen_mappings m ON m.source_system = p.source_system AND m.source_table = p.publish_tablename
WHERE p.load_mode <> 'INVALID' AND qualified_target IS NOT NULL AND p.data_src_nm IS NOT NULL
