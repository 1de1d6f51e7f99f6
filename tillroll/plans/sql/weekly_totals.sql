SELECT
    customer_id,
    week_start,
    count(*) AS orders,
    CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(29, 4)) AS revenue,
    last(address_id ORDER BY dt, order_id NULLS FIRST, address_id NULLS FIRST) AS last_address
FROM (${plans/customer_orders})
GROUP BY customer_id, week_start
