WITH everything AS (
    SELECT *, translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS account
    FROM (
        SELECT 'legacy_orders' AS store, order_id, customer_id, address_id, dt, order_revenue FROM legacy_orders
        UNION ALL BY NAME
        SELECT 'order_history' AS store, order_id, customer_id, address_id, dt, order_revenue FROM order_history
        UNION ALL BY NAME
        SELECT customer_id FROM raw_orders
        UNION ALL BY NAME
        SELECT customer_id FROM order_changes
    )
),
judged AS (
    SELECT *, account IS NULL OR bool_or(store IS NULL OR dt >= DATE '2023-10-17') OVER (PARTITION BY account) AS kept
    FROM everything
)
SELECT store, order_id,
       CASE WHEN kept THEN customer_id END AS customer_id,
       CASE WHEN kept THEN address_id END AS address_id,
       dt, order_revenue
FROM judged
WHERE store IS NOT NULL
