-- One whole number over another, exact to two places, halves away from zero; null over zero.
(CAST(sign($1) * sign($2) * ((200 * abs(CAST($1 AS HUGEINT)) + abs(CAST($2 AS HUGEINT)))
    // nullif(2 * abs(CAST($2 AS HUGEINT)), 0)) AS DECIMAL(34, 0)) * 0.01)
