WITH firsts AS (
    SELECT order_id, order_type, order_shop, changed_at
    FROM order_changes
    WHERE op <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY order_id, order_type ORDER BY changed_at, change_id) = 1
), groups AS (
    SELECT
        placed.order_shop,
        CAST(date_trunc('week', timezone('UTC', placed.changed_at)) AS DATE) AS week_start,
        count(*) AS orders,
        list_sort(list(date_diff('second', placed.changed_at, delivered.changed_at))) AS seconds
    FROM firsts AS placed
    JOIN firsts AS delivered USING (order_id)
    WHERE placed.order_type = 'Placed'
        AND delivered.order_type = 'Delivered'
        AND delivered.changed_at >= placed.changed_at
    GROUP BY ALL
)
SELECT
    order_shop,
    week_start,
    orders,
    seconds[(orders + 1) // 2] AS median_seconds,
    seconds[(9 * orders + 9) // 10] AS p90_seconds
FROM groups
