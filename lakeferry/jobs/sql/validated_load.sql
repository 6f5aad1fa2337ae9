-- uses: shipment_slices
SELECT
    p.*,
    CASE
        WHEN (p.data_src_nm IN (SELECT data_src_nm FROM shipment_slices)) IS NOT TRUE THEN 'UNMAPPED_SLICE'
        WHEN p.shipment_id IS NULL OR p.line_no IS NULL THEN 'NULL_KEY'
        WHEN p.del_flg NOT IN ('0', '1') THEN 'BAD_DELETE_FLAG'
        WHEN NOT EXISTS (
            SELECT 1 FROM ingestion_log j
            WHERE j.file_id = p.file_id AND j.batch_id = p.batch_id
                AND j.published_status = 'SUCCESS' AND trim(j.curated_status, ' ') = 'SUCCESS'
        ) THEN 'FILE_NOT_READY'
        ELSE 'LOADED'
    END AS verdict
FROM pub_shipments p
WHERE p.batch_id = 'B20240328'
