SELECT
    order_shop,
    week_start,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(29, 4)) AS revenue,
    CAST(coalesce(sum(order_cost), 0) AS DECIMAL(29, 4)) AS cost,
    CAST(coalesce(sum(order_profit), 0) AS DECIMAL(29, 4)) AS profit,
    CAST(profit AS DOUBLE) / CAST(nullif(revenue, 0) AS DOUBLE) AS margin,
    count(*) FILTER (order_type = 'Returned')
        / nullif(count(*) FILTER (order_type IN ('Delivered', 'Returned')), 0) AS return_rate,
    count(*) FILTER (first_order_active = 1) AS first_orders
FROM (${plans/dated_orders})
GROUP BY order_shop, week_start
