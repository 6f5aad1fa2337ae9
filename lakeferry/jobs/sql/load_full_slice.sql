SELECT * FROM tgt_accounts WHERE data_src_nm IS DISTINCT FROM 'erp_north_feed'
UNION ALL
SELECT * FROM pub_accounts WHERE data_src_nm = 'erp_north_feed'
