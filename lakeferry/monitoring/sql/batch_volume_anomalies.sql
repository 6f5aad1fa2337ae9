WITH cells AS (
    SELECT data_src_nm, batch_id, count(*) AS n FROM pub_shipments
    WHERE data_src_nm IS NOT NULL AND batch_id IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT data_src_nm, unnest((SELECT list(DISTINCT batch_id) FROM cells)) AS batch_id
    FROM (SELECT DISTINCT data_src_nm FROM cells)
)
SELECT
    data_src_nm, batch_id,
    coalesce(n, 0) AS row_count,
    median(coalesce(n, 0)::DOUBLE) OVER (PARTITION BY data_src_nm) AS median_rows,
    row_count / nullif(median_rows, 0) AS ratio,
    CASE
        WHEN median_rows = 0 THEN 'SPARSE'
        WHEN row_count > 3 * median_rows THEN 'HIGH'
        WHEN 4 * row_count < median_rows THEN 'LOW'
        ELSE 'NORMAL'
    END AS verdict
FROM grid
LEFT JOIN cells USING (data_src_nm, batch_id)
