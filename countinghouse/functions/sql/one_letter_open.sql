flatten([[left($text, n) || '?' || substr($text, n + 1), left($text, n) || '?' || substr($text, n + 2)]
    FOR n IN generate_series(0, length($text))])
