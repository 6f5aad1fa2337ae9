WITH states AS (
    SELECT
        data_src_nm, account_id, batch_id, account_name, account_type, credit_limit,
        if(del_flg = '1', 'deleted', to_json([account_name, account_type, credit_limit::VARCHAR])::VARCHAR) AS state
    FROM pub_accounts
    WHERE data_src_nm IS NOT NULL AND account_id IS NOT NULL AND batch_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY data_src_nm, account_id, batch_id
        ORDER BY published_at DESC, account_name DESC, account_type DESC, credit_limit DESC, del_flg DESC
    ) = 1
),
starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY data_src_nm, account_id ORDER BY batch_id)
),
periods AS (
    SELECT *, lead(batch_id) OVER (PARTITION BY data_src_nm, account_id ORDER BY batch_id) AS valid_to FROM starts
)
SELECT
    data_src_nm, account_id, batch_id AS valid_from, valid_to, valid_to IS NULL AS is_current,
    account_name, account_type, credit_limit
FROM periods
WHERE state <> 'deleted'
