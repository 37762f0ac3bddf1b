CAST(${two_place_ratio: 100 * sum($1) $2; 100 * count($1) $2} AS DECIMAL(12, 2))
