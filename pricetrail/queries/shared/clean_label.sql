lower(trim($1, ' '))
