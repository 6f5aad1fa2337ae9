SELECT
    account_id,
    count(*) FILTER (is_shipment) AS shipment_rows,
    count(*) FILTER (NOT is_shipment) AS visit_rows,
    min(batch_id) AS first_batch,
    EXISTS (SELECT 1 FROM pub_accounts a WHERE a.account_id = facts.account_id) AS published
FROM (
    SELECT account_id, batch_id, del_flg, true AS is_shipment FROM tgt_shipments
    UNION ALL
    SELECT account_id, batch_id, del_flg, false FROM tgt_visits
) facts
ANTI JOIN tgt_accounts USING (account_id)
WHERE account_id IS NOT NULL AND del_flg IS DISTINCT FROM '1'
GROUP BY account_id
