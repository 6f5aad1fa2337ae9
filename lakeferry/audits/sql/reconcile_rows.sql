SELECT
    * EXCLUDE (published),
    count(*) FILTER (published) AS published_copies,
    count(*) FILTER (NOT published) AS target_copies
FROM (SELECT *, true AS published FROM pub_shipments UNION ALL SELECT *, false FROM tgt_shipments)
WHERE del_flg IS DISTINCT FROM '1'
GROUP BY ALL
HAVING published_copies <> target_copies
