nullif(trim(@upper($text), ' '), '')
