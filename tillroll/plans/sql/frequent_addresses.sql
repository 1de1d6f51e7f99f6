SELECT
    address_id,
    count(*) AS orders_estimate,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_orders
FROM order_history
WHERE address_id IS NOT NULL
GROUP BY address_id
QUALIFY 500 * orders_estimate >= total_orders
