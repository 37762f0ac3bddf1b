CAST(${two_place_ratio: 10000 * CAST($2 - $1 AS DECIMAL(24, 2)); 100 * $1} AS DECIMAL(18, 2))
