SELECT * FROM tgt_shipments WHERE (data_src_nm = 'erp_north_feed' AND batch_id = 'B20240328') IS NOT TRUE
UNION ALL
SELECT * FROM pub_shipments WHERE data_src_nm = 'erp_north_feed' AND batch_id = 'B20240328'
