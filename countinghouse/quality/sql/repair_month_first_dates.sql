WITH readings AS (
    SELECT DISTINCT kept.transaction_id, raw.transaction_date AS raw_text, kept.extract_date,
        kept.transaction_date AS loaded_date, try_strptime(@trim(raw_text), '%m-%d-%Y')::DATE AS repaired_date
    FROM delivered_transactions kept JOIN raw_transactions raw USING (row_no)
    WHERE occurrence = 1 AND regexp_full_match(@trim(raw_text), '\d\d?-\d\d?-\d{4}') AND raw_text NOT LIKE '%0000%'
)
SELECT *, if(loaded_date IS NULL, 'recovered', 'corrected') AS repair
FROM readings
WHERE repaired_date <= extract_date AND (loaded_date BETWEEN repaired_date AND extract_date) IS NOT TRUE
