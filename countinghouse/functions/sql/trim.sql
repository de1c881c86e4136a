trim($text, ' ')
