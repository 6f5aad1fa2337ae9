-- uses: target_lineage
SELECT target_table, data_src_nm, batch_id, reason, count(DISTINCT file_id) AS files, count(*) AS row_count
FROM (
    SELECT
        *,
        CASE
            WHEN NOT EXISTS (FROM ingestion_log j WHERE j.file_id = t.file_id AND j.batch_id = t.batch_id)
                THEN 'NOT_JOURNALLED'
            WHEN NOT EXISTS (
                FROM ingestion_log j
                WHERE j.file_id = t.file_id AND j.batch_id = t.batch_id AND published_status = 'SUCCESS'
            ) THEN 'NOT_PUBLISHED'
            WHEN NOT EXISTS (
                FROM ingestion_log j
                WHERE j.file_id = t.file_id AND j.batch_id = t.batch_id AND published_status = 'SUCCESS'
                    AND trim(curated_status, ' ') = 'SUCCESS'
            ) THEN 'NOT_CURATED'
        END AS reason
    FROM target_lineage t
)
WHERE reason IS NOT NULL
GROUP BY target_table, data_src_nm, batch_id, reason
