-- uses: newest_outcomes
SELECT
    o.source_system, o.batch_id, o.file_id, o.run_id, o.target_status AS outcome,
    CASE
        WHEN count(j.file_id) = 0 THEN 'UNMATCHED'
        WHEN o.target_status <> 'SUCCESS' AND bool_or(trim(j.target_status, ' ') = 'SUCCESS') THEN 'FALSE_SUCCESS'
        WHEN bool_or(trim(j.target_status, ' ') IS DISTINCT FROM o.target_status) THEN 'LOST_UPDATE'
    END AS finding,
    count(j.file_id) AS journal_rows
FROM newest_outcomes o
LEFT JOIN ingestion_log j ON j.data_source = o.source_system AND j.batch_id = o.batch_id AND j.file_id = o.file_id
GROUP BY o.source_system, o.batch_id, o.file_id, o.run_id, o.target_status
HAVING finding IS NOT NULL
