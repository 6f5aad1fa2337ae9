-- uses: both_lineages
SELECT
    subject, data_src_nm, replicated_through,
    max(published_at) AS published_through,
    count(*) FILTER (replicated_through IS NULL OR published_at > replicated_through) AS rows_ahead,
    (epoch_us(published_through) - epoch_us(replicated_through)) / 1e6 AS lag_seconds
FROM (
    SELECT *, max(published_at) FILTER (NOT published) OVER (PARTITION BY subject, data_src_nm) AS replicated_through
    FROM both_lineages
    WHERE data_src_nm IS NOT NULL AND published_at IS NOT NULL
)
WHERE published
GROUP BY subject, data_src_nm, replicated_through
