SELECT * FROM pub_visits
WHERE data_src_nm IN (
    SELECT partition_column FROM replicate_map WHERE data_load_flag = 'A' AND source_table = 'pub_visits'
)
