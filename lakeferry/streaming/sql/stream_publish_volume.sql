-- uses: published_lineage
SELECT
    source_table, data_src_nm, date_trunc('hour', published_at) AS hour_start,
    count(*) AS row_count, count(*) FILTER (del_flg = '1') AS marked_rows, min(batch_id) AS oldest_batch
FROM published_lineage
WHERE published_at IS NOT NULL
GROUP BY ALL
