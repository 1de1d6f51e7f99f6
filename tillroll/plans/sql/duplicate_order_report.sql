SELECT
    order_id,
    count(*) AS row_count,
    count(DISTINCT stored) AS versions,
    count(DISTINCT stored) > 1 AS conflicting,
    CAST(sum(order_revenue) AS DECIMAL(29, 4)) AS counted_revenue,
    min(order_revenue) AS min_revenue,
    max(order_revenue) AS max_revenue
FROM order_history AS stored
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
