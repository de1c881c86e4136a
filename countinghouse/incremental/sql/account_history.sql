WITH changes AS (
    SELECT @upper(account_id) AS id, [@upper(customer_id), @upper(branch_id), @upper(account_status)] AS tracked,
        updated_on
    FROM account_states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY updated_on NULLS FIRST)
)
SELECT id AS account_id, (row_number() OVER timeline)::INTEGER AS version_no, tracked[1] AS customer_id,
    tracked[2] AS branch_id, tracked[3] AS account_status, updated_on AS valid_from,
    lead(updated_on) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY updated_on NULLS FIRST)
