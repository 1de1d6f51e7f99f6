SELECT
    order_city,
    CAST(order_revenue - (order_revenue % 10 + 10) % 10 AS BIGINT) AS band_start,
    count(*) AS orders,
    count(*) FILTER (order_delivery_fee > 0) AS order_count_w_delivery_fee,
    count(*) FILTER (order_packaging_fee > 0) AS order_count_w_packaging_fee,
    CAST(coalesce(sum(order_delivery_fee), 0) AS DECIMAL(29, 4)) AS delivery_fees,
    CAST(coalesce(sum(order_packaging_fee), 0) AS DECIMAL(29, 4)) AS packaging_fees
FROM order_history
WHERE order_revenue IS NOT NULL
GROUP BY ALL
