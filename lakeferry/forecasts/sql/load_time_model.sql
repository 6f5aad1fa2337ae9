SELECT
    source_system, target_table, count(*) AS loads, max(publish_count) AS max_rows,
    if(count(DISTINCT publish_count) > 1, regr_intercept(write_seconds, publish_count), NULL) AS base_seconds,
    if(count(DISTINCT publish_count) > 1, regr_slope(write_seconds, publish_count), NULL) AS seconds_per_row,
    base_seconds + seconds_per_row * 2 * max_rows AS seconds_at_double
FROM (
    SELECT DISTINCT source_system, target_table, run_id, publish_count, write_seconds
    FROM load_results
    WHERE status = 'SUCCESS' AND target_table IS NOT NULL AND isfinite(write_seconds)
)
GROUP BY source_system, target_table
