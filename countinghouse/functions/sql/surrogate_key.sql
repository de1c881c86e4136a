row_number() OVER (ORDER BY left(md5(@upper($text)), 3), @upper($text))
