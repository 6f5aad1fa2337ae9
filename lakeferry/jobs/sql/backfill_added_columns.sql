WITH variants AS (
    SELECT DISTINCT data_src_nm, visit_id, batch_id, file_id, published_at, rep_code, started_at, notes
    FROM pub_visits
), sources AS (
    SELECT data_src_nm, visit_id, batch_id, file_id, published_at, count(*) = 1 AS agree,
           min(rep_code) AS rep_code, min(started_at) AS started_at, min(notes) AS notes
    FROM variants GROUP BY data_src_nm, visit_id, batch_id, file_id, published_at
)
SELECT t.*, CASE WHEN agree THEN rep_code END AS rep_code, CASE WHEN agree THEN started_at END AS started_at,
       CASE WHEN agree THEN notes END AS notes,
       CASE WHEN agree THEN 'FILLED' WHEN NOT agree THEN 'AMBIGUOUS' ELSE 'NO_SOURCE' END AS backfill
FROM tgt_visits t LEFT JOIN sources s
    ON s.data_src_nm = t.data_src_nm AND s.visit_id = t.visit_id AND s.batch_id IS NOT DISTINCT FROM t.batch_id
    AND s.file_id IS NOT DISTINCT FROM t.file_id AND s.published_at IS NOT DISTINCT FROM t.published_at
