-- Each money column named *_avg, averaged exactly and rounded half away from zero to eight places.
-- DuckDB's own avg is a double, so this divides whole ten-thousandths instead.
CAST(
    CAST(
        sign(sum(COLUMNS('_avg$')))
        * ((2 * abs(CAST(sum(COLUMNS('_avg$')) * 10000 AS HUGEINT)) * 10000
            + count(COLUMNS('_avg$'))) // (2 * nullif(count(COLUMNS('_avg$')), 0)))
        AS DECIMAL(30, 0)
    ) * 0.00000001
    AS DECIMAL(23, 8)
)
