-- The mean of order_size, rounded half away from zero to four places.
CAST(
    CAST(
        sign(sum(order_size))
        * ((2 * abs(sum(order_size)) * 10000 + count(order_size))
            // (2 * nullif(count(order_size), 0)))
        AS DECIMAL(30, 0)
    ) * 0.0001
    AS DECIMAL(19, 4)
)
