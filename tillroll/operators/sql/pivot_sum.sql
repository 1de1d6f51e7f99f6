SELECT
    order_city,
    ${functions/week_label} AS period_start,
    CAST(sum(order_size) FILTER (order_type = 'Delivered') AS BIGINT) AS Delivered,
    CAST(sum(order_size) FILTER (order_type = 'Placed') AS BIGINT) AS Placed,
    CAST(sum(order_size) FILTER (order_type = 'Returned') AS BIGINT) AS Returned
FROM order_history
GROUP BY ALL
