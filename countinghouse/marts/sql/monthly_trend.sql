SELECT year(day)::INTEGER AS Year, month(day)::INTEGER AS Month, monthname(day) AS MonthName,
    count(*) AS transaction_count, sum(Amount) AS total_amount
FROM calendar_transactions
GROUP BY ALL
ORDER BY Year, Month
