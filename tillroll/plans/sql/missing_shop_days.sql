SELECT
    order_shop,
    lag(dt) OVER (PARTITION BY order_shop ORDER BY dt) + 1 AS first_day,
    dt - 1 AS last_day,
    CAST(dt - first_day AS INTEGER) AS days
FROM (SELECT DISTINCT order_shop, dt FROM order_history WHERE order_shop IS NOT NULL)
WHERE dt IS NOT NULL
QUALIFY days > 0
