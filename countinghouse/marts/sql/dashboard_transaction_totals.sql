WITH filters AS (
    SELECT month_start, @upper(region) AS region, @upper(TransactionChannel) AS channel, Amount, posting.CustomerKey
    FROM calendar_transactions posting JOIN located_accounts USING (AccountKey)
)
SELECT grouping(month_start, region, channel)::INTEGER AS rolled_up, month_start, region, channel,
    count(*) AS transaction_count, sum(Amount) AS total_amount, count(DISTINCT CustomerKey) AS customer_count
FROM filters
GROUP BY CUBE (month_start, region, channel)
HAVING count(*) > 0
