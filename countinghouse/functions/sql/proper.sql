CASE WHEN @trim($text) <> ''
    THEN upper(replace(left(@trim($text), 1), 'ß', 'SS')) || lower(substr(@trim($text), 2)) END
