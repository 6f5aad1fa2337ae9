-- uses: published_lineage, target_lineage
SELECT source_table[5:] AS subject, true AS published, del_flg IS DISTINCT FROM '1' AS live, * EXCLUDE (source_table)
FROM published_lineage
UNION ALL
SELECT target_table[5:], false, del_flg IS DISTINCT FROM '1', * EXCLUDE (target_table)
FROM target_lineage
