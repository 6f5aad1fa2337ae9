WITH winners AS (
    SELECT * FROM pub_shipments
    WHERE batch_id = 'B20240328' AND data_src_nm IS NOT NULL AND shipment_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY data_src_nm, shipment_id, line_no
        ORDER BY
            published_at DESC, account_id DESC, product_code DESC, ship_date DESC, quantity DESC,
            net_amount DESC, lot_number DESC, del_flg DESC, file_id DESC
    ) = 1
),
applied AS (
    SELECT * FROM winners
    ANTI JOIN (SELECT * FROM tgt_shipments WHERE batch_id > 'B20240328') USING (data_src_nm, shipment_id, line_no)
)
SELECT * FROM tgt_shipments ANTI JOIN applied USING (data_src_nm, shipment_id, line_no)
UNION ALL
SELECT * FROM applied WHERE del_flg IS DISTINCT FROM '1'
