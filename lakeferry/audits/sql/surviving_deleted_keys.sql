SELECT
    data_src_nm, shipment_id, line_no, deleted_in,
    count(*) FILTER (del_flg IS DISTINCT FROM '1') AS live_rows,
    (sum(net_amount) FILTER (del_flg IS DISTINCT FROM '1'))::DECIMAL(24, 2) AS live_amount,
    count(*) FILTER (del_flg = '1') > 0 AS marker_present
FROM (
    SELECT DISTINCT data_src_nm, shipment_id, line_no, batch_id AS deleted_in
    FROM pub_shipments
    QUALIFY del_flg = '1' AND batch_id = max(batch_id) OVER (PARTITION BY data_src_nm, shipment_id, line_no)
)
JOIN tgt_shipments USING (data_src_nm, shipment_id, line_no)
GROUP BY data_src_nm, shipment_id, line_no, deleted_in
HAVING live_rows > 0
