CAST(strftime($text, '%Y%m%d') AS INTEGER)
