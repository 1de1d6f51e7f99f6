SELECT
    order_shop,
    week_start,
    CAST(row_number() OVER (
        PARTITION BY order_shop, week_start
        ORDER BY coalesce(sum(order_profit), 0) DESC, customer_id) AS INTEGER) AS place,
    customer_id,
    count(*) AS orders,
    CAST(coalesce(sum(order_profit), 0) AS DECIMAL(29, 4)) AS profit,
    CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(29, 4)) AS revenue
FROM (${plans/customer_orders})
WHERE order_shop IS NOT NULL
GROUP BY order_shop, week_start, customer_id
QUALIFY place <= 10
