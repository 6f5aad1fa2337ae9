-- uses: both_lineages
SELECT
    subject, data_src_nm, batch_id,
    count(*) FILTER (published) AS published_rows,
    count(*) FILTER (NOT published) AS target_rows,
    count(*) FILTER (published AND live) AS published_live,
    count(*) FILTER (NOT published AND live) AS target_live,
    CASE
        WHEN published_live = target_live THEN 'MATCH'
        WHEN target_live = 0 THEN 'NOT_LOADED'
        WHEN published_live = 0 THEN 'NOT_PUBLISHED'
        WHEN target_live < published_live THEN 'SHORT'
        ELSE 'SURPLUS'
    END AS verdict
FROM both_lineages
GROUP BY subject, data_src_nm, batch_id
