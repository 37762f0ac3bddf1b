WITH sets AS (SELECT min(product_id) AS id, list_sort(list_distinct(${name_words: name})) AS words FROM products GROUP BY 2),
members AS (SELECT id, len(words) AS size, unnest(words) AS word FROM sets)
SELECT one.id AS product_a, other.id AS product_b, count(*) / (one.size + other.size - count(*)) AS similarity
FROM members AS one JOIN members AS other ON one.word = other.word AND one.id < other.id
GROUP BY one.id, other.id, one.size, other.size
HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
