SELECT max(day) AS latest, (max(day) - INTERVAL 6 MONTH)::DATE AS cutoff
FROM calendar_transactions
