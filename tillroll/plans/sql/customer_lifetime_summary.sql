WITH kept AS (
    SELECT *
    FROM (FROM legacy_orders UNION ALL BY NAME FROM order_history)
    WHERE customer_id IS NOT NULL AND dt IS NOT NULL
), channels AS (
    SELECT customer_id, order_source AS top_source
    FROM kept
    GROUP BY customer_id, order_source
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY count(*) DESC, order_source DESC NULLS LAST) = 1
)
SELECT
    customer_id,
    min(dt) AS first_dt,
    max(dt) AS last_dt,
    count(*) AS orders,
    count(DISTINCT date_trunc('week', dt)) AS active_weeks,
    CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(29, 4)) AS revenue,
    CAST(coalesce(sum(order_profit), 0) AS DECIMAL(29, 4)) AS profit,
    CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(29, 4)) AS discount,
    last(address_id ORDER BY dt, order_id NULLS FIRST, address_id NULLS FIRST) AS last_address,
    top_source
FROM kept
JOIN channels USING (customer_id)
GROUP BY customer_id, top_source
