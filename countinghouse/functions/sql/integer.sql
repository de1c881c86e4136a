CASE WHEN regexp_full_match(@trim($text), '[+-]?\d+') THEN TRY_CAST($text AS INTEGER) END
