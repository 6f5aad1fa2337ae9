SELECT
    trim(regexp_replace(regexp_replace(first_line, '[0-9]+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ') AS signature,
    count(*) AS failures,
    count(DISTINCT file_id) AS files,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT source_system) AS sources,
    min(finished_at) AS first_seen,
    max(finished_at) AS last_seen
FROM (
    SELECT *, translate(
        regexp_extract(message, '^[^\r\n]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS first_line
    FROM load_results
    WHERE status = 'FAILED'
)
GROUP BY ALL
