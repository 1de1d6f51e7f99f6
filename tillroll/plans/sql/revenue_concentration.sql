WITH spenders AS (
    SELECT customer_id, CAST(sum(order_revenue) AS DECIMAL(29, 4)) AS revenue
    FROM order_history
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING sum(order_revenue) > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER ranking AS place,
        sum(revenue) OVER ranking AS running,
        sum(revenue) OVER () AS total
    FROM spenders
    WINDOW ranking AS (ORDER BY revenue DESC, customer_id)
)
SELECT
    customer_id,
    revenue,
    place,
    CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS running_share,
    CASE
        WHEN 100 * (running - revenue) < 80 * total THEN 'A'
        WHEN 100 * (running - revenue) < 95 * total THEN 'B'
        ELSE 'C'
    END AS tier
FROM ranked
