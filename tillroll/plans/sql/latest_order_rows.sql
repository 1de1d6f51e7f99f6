SELECT
    *,
    CASE WHEN order_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY order_id) END AS deliveries
FROM raw_orders
QUALIFY order_id IS NULL
    OR row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, row_id DESC) = 1
