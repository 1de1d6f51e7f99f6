WITH groups AS (
    SELECT
        order_source, week_start, count(*) AS orders,
        list(order_revenue ORDER BY order_revenue) AS ascending
    FROM (${plans/dated_orders})
    WHERE order_revenue IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_source,
    week_start,
    orders,
    ascending[(25 * orders + 99) // 100] AS p25,
    ascending[(50 * orders + 99) // 100] AS p50,
    ascending[(75 * orders + 99) // 100] AS p75,
    ascending[(95 * orders + 99) // 100] AS p95
FROM groups
