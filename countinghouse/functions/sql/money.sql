CASE WHEN regexp_full_match(@trim($text), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST($text AS DECIMAL(18, 2)) END
