SELECT
    CAST(3 - grouping(month_start) - grouping(order_city) - grouping(order_shop) AS INTEGER)
        AS depth,
    month_start,
    order_city,
    order_shop,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(29, 4)) AS revenue,
    CAST(coalesce(sum(order_profit), 0) AS DECIMAL(29, 4)) AS profit
FROM (${plans/dated_orders})
GROUP BY ROLLUP (month_start, order_city, order_shop)
HAVING count(*) > 0
