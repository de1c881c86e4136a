SELECT min(MerchantName) AS MerchantName, count(*) AS transaction_count, sum(Amount) AS total_amount
FROM fact_transactions purchase
WHERE length(purchase.MerchantName) > 0
GROUP BY @upper(purchase.MerchantName)
ORDER BY total_amount DESC, MerchantName
LIMIT 20
