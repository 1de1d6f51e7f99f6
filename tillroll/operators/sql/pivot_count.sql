SELECT
    customer_id,
    ${functions/week_label} AS period_start,
    nullif(count(*) FILTER (order_type = 'Delivered'), 0) AS Delivered,
    nullif(count(*) FILTER (order_type = 'Placed'), 0) AS Placed,
    nullif(count(*) FILTER (order_type = 'Returned'), 0) AS Returned
FROM order_history
GROUP BY ALL
