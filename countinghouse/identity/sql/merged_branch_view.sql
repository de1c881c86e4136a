WITH listings AS (
    SELECT *, nullif(regexp_replace(@upper(city), '\PL', '', 'g'), '') AS letters FROM dim_branch
), twins AS (
    SELECT listed.BranchKey, min(@upper(twin.branch_id)) AS first_twin
    FROM listings listed
    JOIN listings twin ON twin.BranchKey = listed.BranchKey
        OR @id(twin.branch_name) = @id(listed.branch_name)
        AND strftime(twin.opening_date, '%Y%m%d')
            IN (strftime(listed.opening_date, '%Y%m%d'), strftime(listed.opening_date, '%Y%d%m'))
        AND CASE WHEN twin.letters IS NULL OR listed.letters IS NULL THEN twin.opening_date = listed.opening_date
            ELSE list_has_any(@one_letter_open(twin.letters), @one_letter_open(listed.letters)) END
    GROUP BY listed.BranchKey
)
SELECT arg_min(branch_id, @upper(branch_id)) AS master_id, count(*) AS record_count,
    first(branch_name ORDER BY @upper(branch_id)) AS branch_name,
    any_value(nullif(region, '') ORDER BY @upper(branch_id)) AS region, sum(total_accounts)::BIGINT AS total_accounts,
    sum(total_transactions)::BIGINT AS total_transactions,
    sum(corrected_transaction_amount) AS corrected_transaction_amount, sum(total_complaints)::BIGINT AS total_complaints
FROM branch_performance JOIN twins USING (BranchKey)
GROUP BY first_twin
