-- uses: active_config_ranked
SELECT
    o.source_system, o.source_object_name, b.batch_id,
    max(f.parent_batch_id) FILTER (f.parent_batch_id < b.batch_id) AS last_delivered
FROM (SELECT DISTINCT source_system, source_object_name FROM active_config_ranked) o
JOIN (SELECT DISTINCT parent_batch_id AS batch_id FROM file_log) b
    ON o.source_object_name IS NOT NULL AND b.batch_id IS NOT NULL
LEFT JOIN (SELECT DISTINCT source_system, pattern_name, parent_batch_id FROM file_log) f
    ON f.source_system = o.source_system AND f.pattern_name = o.source_object_name
GROUP BY ALL
HAVING count(*) FILTER (f.parent_batch_id = b.batch_id) = 0
