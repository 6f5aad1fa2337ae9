WITH attempts AS (
    SELECT source_system, batch_id, file_id, run_id, bool_and(status = 'SUCCESS') AS ok, max(finished_at) AS ended
    FROM load_results
    GROUP BY ALL
)
SELECT
    source_system, batch_id, file_id,
    count(*) AS attempts,
    count(*) FILTER (NOT ok) AS failed_attempts,
    first(ended ORDER BY run_id) FILTER (NOT ok) AS first_failed_at,
    first(ended ORDER BY run_id) FILTER (ok AND run_id > first_failure) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(first_failed_at)) / 1e6 AS recovery_seconds,
    if(last(ok ORDER BY run_id), 'SUCCESS', 'FAILED') AS last_status
FROM attempts
JOIN (SELECT source_system, batch_id, file_id, min(run_id) AS first_failure FROM attempts WHERE NOT ok GROUP BY ALL)
    USING (source_system, batch_id, file_id)
GROUP BY source_system, batch_id, file_id
