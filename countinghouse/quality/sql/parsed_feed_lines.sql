WITH matched AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') || ',' AS line,
        regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM feed_lines
    WHERE line_no <> 1
), unquoted AS (
    SELECT file_name, line_no,
        CASE WHEN len(fields) = 7 AND array_to_string(fields, ',') || ',' = line THEN [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '') FOR field IN fields
        ] END AS v
    FROM matched
)
SELECT file_name, line_no,
    CASE WHEN v IS NULL THEN 'malformed'
        WHEN greatest(length(v[1]), length(v[2]), length(v[3]), length(v[4]), length(v[5])) > 20
            OR length(v[6]) > 100 OR length(v[7]) > 30 THEN 'overwide'
        ELSE 'landed' END AS status,
    v[1] AS transaction_id, v[2] AS account_id, v[3] AS transaction_date, v[4] AS transaction_type, v[5] AS amount,
    v[6] AS merchant_name, v[7] AS transaction_channel
FROM unquoted
