SELECT
    order_shop, period_start,
    delivered_avg AS Delivered, placed_avg AS Placed, returned_avg AS Returned
FROM (
    SELECT order_shop, period_start, ${functions/money_means} AS '\0'
    FROM (
        SELECT
            order_shop,
            ${functions/week_label} AS period_start,
            CASE order_type WHEN 'Delivered' THEN order_revenue END AS delivered_avg,
            CASE order_type WHEN 'Placed' THEN order_revenue END AS placed_avg,
            CASE order_type WHEN 'Returned' THEN order_revenue END AS returned_avg
        FROM order_history
    )
    GROUP BY order_shop, period_start
)
