-- uses: published_lineage
SELECT source_table, data_src_nm, batch_id, count(*) AS row_count, count(*) FILTER (del_flg = '1') AS marked_rows
FROM published_lineage
GROUP BY ALL
