-- uses: incomplete_files
WITH lineage AS (
    SELECT 'shipments' AS subject, 1 AS side, file_id, batch_id, del_flg FROM pub_shipments
    UNION ALL SELECT 'accounts', 1, file_id, batch_id, del_flg FROM pub_accounts
    UNION ALL SELECT 'visits', 1, file_id, batch_id, del_flg FROM pub_visits
    UNION ALL SELECT 'shipments', -1, file_id, batch_id, del_flg FROM tgt_shipments
    UNION ALL SELECT 'accounts', -1, file_id, batch_id, del_flg FROM tgt_accounts
    UNION ALL SELECT 'visits', -1, file_id, batch_id, del_flg FROM tgt_visits
), balances AS (
    SELECT file_id, batch_id, sum(side) AS balance
    FROM lineage GROUP BY file_id, batch_id, subject, del_flg IS NOT DISTINCT FROM '1'
), arrived AS (
    SELECT file_id, batch_id FROM balances GROUP BY ALL HAVING bool_and(balance = 0)
), judged AS (
    SELECT j.*, CASE
        WHEN trim(target_status, ' ') = 'SUCCESS'
            AND EXISTS (FROM incomplete_files i WHERE i.file_id = j.file_id AND i.batch_id = j.batch_id)
            THEN 'REOPENED'
        WHEN published_status = 'SUCCESS' AND trim(curated_status, ' ') = 'SUCCESS'
            AND coalesce(trim(target_status, ' '), '') NOT IN ('SUCCESS', 'FAILED')
            AND EXISTS (FROM arrived a WHERE a.file_id = j.file_id AND a.batch_id = j.batch_id)
            THEN 'CONFIRMED'
        ELSE 'KEPT' END AS verdict
    FROM ingestion_log j
)
SELECT file_id, batch_id, data_source,
       CASE verdict WHEN 'KEPT' THEN target_status WHEN 'CONFIRMED' THEN 'SUCCESS' END AS target_status,
       CASE WHEN verdict <> 'REOPENED' THEN target_location END AS target_location,
       CASE WHEN verdict <> 'REOPENED' THEN target_record_count END AS target_record_count,
       CASE verdict WHEN 'KEPT' THEN target_message WHEN 'CONFIRMED' THEN 'File processed successfully' END
           AS target_message,
       verdict AS "action"
FROM judged
