-- uses: shipment_slices
SELECT
    data_src_nm, batch_id, count(*) AS row_count,
    sum(quantity)::BIGINT AS total_quantity, sum(net_amount)::DECIMAL(24, 2) AS total_amount
FROM pub_shipments
JOIN shipment_slices USING (data_src_nm)
GROUP BY data_src_nm, batch_id
