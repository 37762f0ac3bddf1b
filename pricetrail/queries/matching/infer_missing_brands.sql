WITH labelled AS (SELECT product_id, name, ${known_label: brand} AS brand FROM products),
brands AS (SELECT DISTINCT brand, ${name_words: brand} AS words FROM labelled WHERE len(words) > 0),
unbranded AS (
    SELECT product_id, ' ' || array_to_string(${name_words: name}, ' ') || ' ' AS spaced FROM labelled WHERE brand IS NULL
),
mentions AS (
    SELECT product_id, brand, len(words) AS length, instr(spaced, ' ' || array_to_string(words, ' ') || ' ') AS start
    FROM unbranded LEFT JOIN brands ON contains(spaced, ' ' || array_to_string(words, ' ') || ' ')
)
SELECT product_id, first(brand ORDER BY start, length DESC, brand) AS inferred_brand,
       CAST(count(brand) AS INTEGER) AS candidates
FROM mentions
GROUP BY product_id
