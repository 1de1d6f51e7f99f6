SELECT
    coalesce(order_id, 0) AS order_id,
    customer_id,
    order_type,
    order_source,
    coalesce(order_profit, 0) AS order_profit,
    coalesce(order_packaging_fee, 0) AS order_packaging_fee,
    coalesce(discount_active, 0) AS discount_active,
    coalesce(address_id, 0) AS address_id,
    dt,
    coalesce(order_revenue, 0) AS revenue,
    CAST(0 AS DECIMAL(19, 4)) AS delivery_fee,
    coalesce(order_size, 0) AS item_count
FROM legacy_orders
