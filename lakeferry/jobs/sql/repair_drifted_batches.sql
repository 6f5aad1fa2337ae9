-- uses: shipment_slices, reconcile_rows
SELECT data_src_nm, batch_id, rows_before, rows_after
FROM (SELECT data_src_nm, batch_id, count(*) AS rows_before FROM tgt_shipments GROUP BY ALL)
JOIN (SELECT data_src_nm, batch_id, count(*) AS rows_after FROM pub_shipments GROUP BY ALL)
    USING (data_src_nm, batch_id)
JOIN (SELECT DISTINCT data_src_nm, batch_id FROM reconcile_rows) USING (data_src_nm, batch_id)
JOIN shipment_slices USING (data_src_nm)
