SELECT entity, id AS record_id, count(*) AS row_count, count(DISTINCT others) AS version_count,
    min(row_no) AS first_row_no
FROM raw_records
WHERE id IS NOT NULL
GROUP BY entity, id
HAVING count(*) > 1
