regexp_extract_all(lower($1), '[\pL\pN]+')
