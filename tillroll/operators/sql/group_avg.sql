SELECT
    order_source,
    period_start,
    ${functions/size_mean} AS order_size_avg,
    CAST(${functions/money_means} AS DECIMAL(19, 4)) AS '\0'
FROM (
    SELECT
        order_source, ${functions/week_label} AS period_start, order_size,
        order_revenue AS order_revenue_avg, discount_amount AS discount_amount_avg
    FROM order_history
)
GROUP BY order_source, period_start
