-- An amount divided by its own currency's rate and multiplied by the wanted currency's.
TRY_CAST(${two_place_ratio:
    CAST(TRY_CAST(CAST($1 AS VARCHAR) AS DECIMAL(22, 12)) * 1000000000000 AS HUGEINT)
        * CAST(CAST($3 AS DECIMAL(28, 8)) * 100000000 AS HUGEINT);
    CAST(CAST($2 AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) * 1000000000000} AS DECIMAL(12, 2))
