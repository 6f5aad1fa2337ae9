SELECT 'tgt_shipments' AS target_table, del_flg, data_src_nm, batch_id, file_id, published_at FROM tgt_shipments
UNION ALL
SELECT 'tgt_accounts', del_flg, data_src_nm, batch_id, file_id, published_at FROM tgt_accounts
UNION ALL
SELECT 'tgt_visits', del_flg, data_src_nm, batch_id, file_id, published_at FROM tgt_visits
