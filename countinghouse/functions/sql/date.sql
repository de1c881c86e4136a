CASE WHEN $text NOT LIKE '%0000%' AND regexp_full_match(
        @trim($text), '\d{4}-\d\d?-\d\d?|\d\d?[/.-]\d\d?[/.-]\d{4}|\d\d?-[A-Za-z]{3}-\d{4}|\d\d? [A-Za-z]+ \d{4}')
    THEN CASE WHEN regexp_matches(@trim($text), '^\d{4}')
        THEN try_strptime(@trim($text), '%Y-%m-%d')
        ELSE try_strptime(@trim($text), ['%d/%m/%Y', '%d.%m.%Y', '%d-%m-%Y', '%d-%b-%Y', '%d %b %Y', '%d %B %Y'])
    END::DATE END
