SELECT entity, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (@trim(value) = '') AS blank_count, max(length(value))::INTEGER AS max_length,
    count(DISTINCT value) AS distinct_raw, count(DISTINCT trim(@upper(value), ' ')) AS distinct_folded
FROM raw_values
GROUP BY entity, column_name
