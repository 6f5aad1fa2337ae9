SELECT 'pub_shipments' AS source_table, del_flg, data_src_nm, batch_id, file_id, published_at FROM pub_shipments
UNION ALL
SELECT 'pub_accounts', del_flg, data_src_nm, batch_id, file_id, published_at FROM pub_accounts
UNION ALL
SELECT 'pub_visits', del_flg, data_src_nm, batch_id, file_id, published_at FROM pub_visits
