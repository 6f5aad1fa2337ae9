WITH loads AS (
    SELECT
        source_system, target_table, run_id, NOT bool_or(status = 'SUCCESS') AS failed,
        lead(run_id) OVER runs AS next_run_id,
        sum(bool_or(status = 'SUCCESS')::INT) OVER runs AS successes_so_far
    FROM load_results
    GROUP BY source_system, target_table, run_id
    WINDOW runs AS (PARTITION BY source_system, target_table ORDER BY run_id)
)
SELECT
    l.source_system, l.target_table, min(l.run_id) AS first_run_id, max(l.run_id) AS last_run_id,
    count(DISTINCT l.run_id) AS runs, count(DISTINCT r.file_id) AS files, min(r.finished_at) AS started_at,
    last(l.next_run_id ORDER BY l.run_id) AS recovered_run_id
FROM loads l
JOIN load_results r
    ON r.source_system = l.source_system AND r.run_id = l.run_id AND r.target_table IS NOT DISTINCT FROM l.target_table
WHERE l.failed
GROUP BY l.source_system, l.target_table, l.successes_so_far
