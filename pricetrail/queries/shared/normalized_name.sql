CASE WHEN $1 IS NOT NULL THEN coalesce(array_to_string(list_transform(
    regexp_extract_all(
        regexp_replace(trim(regexp_replace(lower($1), '[\t-\r\x85\pZ]+', ' ', 'g'), ' '), '[^\pL\pN_ -]', '', 'g'),
        '[\p{Ll}\p{Lu}\p{Lt}]+|.'),
    lambda run: upper(run[1]).replace('ẞ', 'Ss') || run[2:]), ''), '') END
