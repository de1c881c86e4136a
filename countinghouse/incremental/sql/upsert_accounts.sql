SELECT *,
    CASE WHEN updated_on IS NULL THEN 'kept'
        WHEN bool_or(updated_on IS NULL) OVER (PARTITION BY @upper(account_id)) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM account_states
QUALIFY row_number() OVER (PARTITION BY @upper(account_id) ORDER BY updated_on DESC NULLS LAST) = 1
