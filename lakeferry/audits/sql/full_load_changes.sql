-- uses: chosen_mappings
SELECT
    data_src_nm, account_id,
    CASE WHEN bool_and(published) THEN 'INSERT' WHEN bool_or(published) THEN 'UPDATE' ELSE 'DELETE' END AS change_type,
    count(*) FILTER (published) AS published_rows,
    count(*) FILTER (NOT published) AS target_rows
FROM (
    SELECT
        *,
        json_array(account_name, account_type, address, segments, credit_limit::VARCHAR, del_flg)::VARCHAR AS content
    FROM (SELECT *, true AS published FROM pub_accounts UNION ALL SELECT *, false FROM tgt_accounts)
)
WHERE data_src_nm IN (
    SELECT data_src_nm FROM chosen_mappings
    WHERE source_table = 'pub_accounts' AND target_table = 'tgt_accounts' AND load_mode = 'FULL'
)
GROUP BY data_src_nm, account_id
HAVING list_sort(list(content) FILTER (published)) IS DISTINCT FROM list_sort(list(content) FILTER (NOT published))
