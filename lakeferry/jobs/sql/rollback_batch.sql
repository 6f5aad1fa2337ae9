-- Each table's rows before and after one source's batch is taken out of its incremental targets.
-- uses: chosen_mappings, target_lineage
WITH judged AS (
    SELECT target_table AS table_name, batch_id = 'B20240328' AND EXISTS (
        SELECT 1 FROM chosen_mappings m
        WHERE m.source_system = 'ERP_NORTH' AND m.load_mode IN ('INCR', 'INCR_PURGE')
          AND m.target_table = held.target_table AND m.data_src_nm = held.data_src_nm
    ) AS changed
    FROM target_lineage held
    UNION ALL
    SELECT 'ingestion_log', data_source = 'ERP_NORTH' AND batch_id = 'B20240328' AND (
        target_status IS NOT NULL OR target_location IS NOT NULL OR target_completed_at IS NOT NULL
        OR target_record_count IS NOT NULL OR target_message IS NOT NULL
    )
    FROM ingestion_log
)
SELECT t.table_name, count(j.table_name) AS rows_before, count(*) FILTER (j.changed) AS rows_changed,
       rows_before - if(t.table_name = 'ingestion_log', 0, rows_changed) AS rows_after
FROM (VALUES ('tgt_shipments'), ('tgt_accounts'), ('tgt_visits'), ('ingestion_log')) t (table_name)
LEFT JOIN judged j ON j.table_name = t.table_name
GROUP BY t.table_name
