-- uses: chosen_mappings
SELECT
    m.source_system, l.batch_id, m.data_src_nm, l.loaded_at,
    count(*) AS batch_rows,
    count(*) FILTER (p.published_at > l.loaded_at) AS late_rows,
    max(p.published_at) FILTER (p.published_at > l.loaded_at) AS last_published_at
FROM chosen_mappings m
JOIN (
    SELECT source_system, batch_id, max(finished_at) AS loaded_at
    FROM load_results
    WHERE status = 'SUCCESS' AND target_table = 'tgt_shipments'
    GROUP BY ALL
) l ON l.source_system = m.source_system
JOIN pub_shipments p ON p.data_src_nm = m.data_src_nm AND p.batch_id = l.batch_id
WHERE m.source_table = 'pub_shipments' AND m.target_table = 'tgt_shipments' AND m.load_mode IN ('INCR', 'INCR_PURGE')
GROUP BY ALL
HAVING late_rows > 0
