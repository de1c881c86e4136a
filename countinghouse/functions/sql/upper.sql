upper(replace($text, 'ß', 'SS'))
