SELECT count(*) - count(CustomerKey) AS orphan_account_count
FROM dim_account
