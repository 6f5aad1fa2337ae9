WITH p AS (
    SELECT * FROM pub_shipments
    QUALIFY count(*) OVER (PARTITION BY data_src_nm, batch_id, file_id, shipment_id, line_no) = 1
),
t AS (
    SELECT * FROM tgt_shipments
    QUALIFY count(*) OVER (PARTITION BY data_src_nm, batch_id, file_id, shipment_id, line_no) = 1
),
compared AS (
    SELECT data_src_nm, v.*
    FROM p
    JOIN t USING (data_src_nm, batch_id, file_id, shipment_id, line_no),
    LATERAL (VALUES
        ('account_id', p.account_id IS DISTINCT FROM t.account_id, t.account_id IS NULL),
        ('product_code', p.product_code IS DISTINCT FROM t.product_code, t.product_code IS NULL),
        ('ship_date', p.ship_date IS DISTINCT FROM t.ship_date, t.ship_date IS NULL),
        ('quantity', p.quantity IS DISTINCT FROM t.quantity, t.quantity IS NULL),
        ('net_amount', p.net_amount IS DISTINCT FROM t.net_amount, t.net_amount IS NULL),
        ('lot_number', p.lot_number IS DISTINCT FROM t.lot_number, t.lot_number IS NULL),
        ('del_flg', p.del_flg IS DISTINCT FROM t.del_flg, t.del_flg IS NULL),
        ('published_at', p.published_at IS DISTINCT FROM t.published_at, t.published_at IS NULL)
    ) v(column_name, differs, target_is_null)
)
SELECT
    data_src_nm, column_name, count(*) AS pairs, count(*) FILTER (differs) AS mismatches,
    count(*) FILTER (differs AND target_is_null) AS null_in_target
FROM compared
GROUP BY ALL
