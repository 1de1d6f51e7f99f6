WITH periods AS (
    SELECT
        *,
        ${functions/week_label} AS period,
        CAST(0 AS DECIMAL(19, 4)) AS discount_amount,
        CAST(0 AS DECIMAL(19, 4)) AS order_delivery_fee
    FROM legacy_orders
    WHERE customer_id IS NOT NULL AND dt IS NOT NULL
)
SELECT
    customer_id, dt AS period_start, order_size_avg, order_revenue_avg, discount_amount_avg,
    order_delivery_fee_avg, order_packaging_fee_avg, order_revenue_sum, order_profit_sum
FROM (${plans/summary_of_periods})
