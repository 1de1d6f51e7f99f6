SELECT * REPLACE (
    coalesce(order_id, 0) AS order_id,
    coalesce(order_source, 'unknown') AS order_source,
    coalesce(order_revenue, 0) AS order_revenue,
    coalesce(order_size, 0) AS order_size,
    coalesce(order_cost, 0) AS order_cost,
    coalesce(order_profit, 0) AS order_profit,
    coalesce(order_packaging_fee, 0) AS order_packaging_fee,
    coalesce(order_delivery_fee, 0) AS order_delivery_fee,
    coalesce(discount_active, 0) AS discount_active,
    coalesce(discount_amount, 0) AS discount_amount,
    coalesce(address_id, 0) AS address_id,
    coalesce(payment_source, 'unknown') AS payment_source,
    coalesce(days_since_last_order, 0) AS days_since_last_order,
    coalesce(first_order_active, 0) AS first_order_active
)
FROM order_history
