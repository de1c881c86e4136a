TRY_CAST(@money($text) AS DECIMAL(5, 2))
