SELECT
    order_city,
    order_shop,
    TRY_CAST(sum(order_revenue) AS DECIMAL(19, 4)) AS order_revenue_sum,
    TRY_CAST(sum(order_cost) AS DECIMAL(19, 4)) AS order_cost_sum,
    TRY_CAST(sum(order_profit) AS DECIMAL(19, 4)) AS order_profit_sum,
    CAST(sum(order_size) AS BIGINT) AS order_size_sum
FROM order_history
GROUP BY ALL
