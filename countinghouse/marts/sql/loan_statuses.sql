SELECT loan_status
FROM loan_status_mix
