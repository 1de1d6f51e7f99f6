SELECT
    month_start,
    order_source,
    payment_source,
    count(*) AS orders,
    count(*) FILTER (order_type = 'Returned') AS returned_orders,
    CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(29, 4)) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, order_source) AS order_share
FROM (${plans/dated_orders})
GROUP BY month_start, order_source, payment_source
