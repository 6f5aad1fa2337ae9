-- uses: both_lineages
SELECT
    file_id, batch_id, subject,
    count(*) FILTER (published) AS published_live,
    count(*) FILTER (NOT published) AS target_live,
    published_live - target_live AS missing_rows
FROM both_lineages
SEMI JOIN (SELECT * FROM ingestion_log WHERE trim(target_status, ' ') = 'SUCCESS') USING (file_id, batch_id)
WHERE live
GROUP BY file_id, batch_id, subject
HAVING published_live <> target_live
