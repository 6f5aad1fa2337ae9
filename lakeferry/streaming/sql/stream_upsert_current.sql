SELECT * FROM pub_shipments
WHERE data_src_nm IS NOT NULL AND shipment_id IS NOT NULL AND line_no IS NOT NULL
QUALIFY del_flg IS DISTINCT FROM '1' AND row_number() OVER (
    PARTITION BY data_src_nm, shipment_id, line_no
    ORDER BY
        batch_id DESC, published_at DESC, account_id DESC, product_code DESC, ship_date DESC, quantity DESC,
        net_amount DESC, lot_number DESC, del_flg DESC, file_id DESC
) = 1
