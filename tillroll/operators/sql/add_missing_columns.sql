SELECT
    *,
    CAST(0 AS DECIMAL(19, 4)) AS order_delivery_fee,
    CAST(0 AS DECIMAL(19, 4)) AS discount_amount,
    'unknown' AS order_shop
FROM legacy_orders
