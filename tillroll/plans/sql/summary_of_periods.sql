-- The 24 summary columns of a relation `periods`: typed orders that have a customer and a date,
-- with their `period` as yyyyMMdd.
WITH means AS (
    SELECT customer_id, period, ${functions/money_means} AS '\0'
    FROM (
        SELECT
            customer_id,
            period,
            order_revenue AS revenue_avg,
            discount_amount AS discount_avg,
            order_delivery_fee AS delivery_avg,
            order_packaging_fee AS packaging_avg,
            CASE order_type WHEN 'Delivered' THEN order_revenue END AS revenue_executed_avg,
            CASE order_type WHEN 'Placed' THEN order_revenue END AS revenue_placed_avg,
            CASE order_type WHEN 'Returned' THEN order_revenue END AS revenue_returned_avg,
            CASE order_type WHEN 'Delivered' THEN order_profit END AS profit_executed_avg,
            CASE order_type WHEN 'Placed' THEN order_profit END AS profit_placed_avg,
            CASE order_type WHEN 'Returned' THEN order_profit END AS profit_returned_avg
        FROM periods
    )
    GROUP BY customer_id, period
), totals AS (
    SELECT
        customer_id,
        period,
        ${functions/size_mean} AS size_avg,
        sum(order_revenue) AS revenue,
        sum(order_profit) AS profit,
        sum(order_size) FILTER (order_type = 'Delivered') AS size_executed,
        sum(order_size) FILTER (order_type = 'Placed') AS size_placed,
        sum(order_size) FILTER (order_type = 'Returned') AS size_returned,
        sum(discount_active) AS discounts,
        last(address_id ORDER BY
            dt,
            CASE WHEN regexp_full_match(CAST(order_id AS VARCHAR), '\s*[+-]?[0-9]+\s*')
                THEN TRY_CAST(order_id AS BIGINT) END NULLS FIRST,
            order_id NULLS FIRST,
            address_id NULLS FIRST) AS last_address,
        count(*) FILTER (order_delivery_fee > 0) AS with_delivery_fee,
        count(*) FILTER (order_packaging_fee > 0) AS with_packaging_fee
    FROM periods
    GROUP BY customer_id, period
), addresses AS (
    SELECT customer_id, period, address_id
    FROM periods
    GROUP BY customer_id, period, address_id
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, period ORDER BY count(*) DESC, address_id DESC NULLS LAST) = 1
), channels AS (
    SELECT customer_id, period, order_source
    FROM periods
    GROUP BY customer_id, period, order_source
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, period ORDER BY count(*) DESC, order_source DESC NULLS LAST) = 1
)
SELECT
    customer_id,
    period AS dt,
    size_avg AS order_size_avg,
    CAST(revenue_avg AS DECIMAL(19, 4)) AS order_revenue_avg,
    CAST(discount_avg AS DECIMAL(19, 4)) AS discount_amount_avg,
    CAST(delivery_avg AS DECIMAL(19, 4)) AS order_delivery_fee_avg,
    CAST(packaging_avg AS DECIMAL(19, 4)) AS order_packaging_fee_avg,
    TRY_CAST(revenue AS DECIMAL(19, 4)) AS order_revenue_sum,
    TRY_CAST(profit AS DECIMAL(19, 4)) AS order_profit_sum,
    coalesce(revenue_executed_avg, 0) AS order_revenue_executed_avg,
    coalesce(revenue_placed_avg, 0) AS order_revenue_placed_avg,
    coalesce(revenue_returned_avg, 0) AS order_revenue_returned_avg,
    coalesce(profit_executed_avg, 0) AS order_profit_executed_avg,
    coalesce(profit_placed_avg, 0) AS order_profit_placed_avg,
    coalesce(profit_returned_avg, 0) AS order_profit_returned_avg,
    CAST(coalesce(size_executed, 0) AS BIGINT) AS order_size_executed_sum,
    CAST(coalesce(size_placed, 0) AS BIGINT) AS order_size_placed_sum,
    CAST(coalesce(size_returned, 0) AS BIGINT) AS order_size_returned_sum,
    CAST(discounts <> 0 AS INTEGER) AS discount_active,
    last_address,
    address_id AS top_address,
    order_source AS payment_source_top,
    with_delivery_fee AS order_count_w_delivery_fee,
    with_packaging_fee AS order_count_w_packaging_fee
FROM totals
JOIN means USING (customer_id, period)
JOIN addresses USING (customer_id, period)
JOIN channels USING (customer_id, period)
