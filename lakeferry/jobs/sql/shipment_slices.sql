SELECT DISTINCT partition_column AS data_src_nm
FROM replicate_map
WHERE data_load_flag = 'A' AND source_table = 'pub_shipments' AND partition_column IS NOT NULL
