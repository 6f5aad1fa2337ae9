SELECT
    run_id, file_id, status_new, conf_id, target_table, publish_count,
    if(status_new = 'FAILED', 'File processing failed', message) AS message, outcome_rows, failed_rows
FROM (
    SELECT
        run_id, file_id, if(count(DISTINCT status) > 1, 'FAILED', min(status)) AS status_new,
        count(*) AS outcome_rows, count(*) FILTER (status = 'FAILED') AS failed_rows
    FROM load_results
    GROUP BY run_id, file_id
)
JOIN (
    SELECT * FROM load_results
    QUALIFY row_number() OVER (PARTITION BY run_id, file_id ORDER BY conf_id, target_table, message, publish_count) = 1
) USING (run_id, file_id)
