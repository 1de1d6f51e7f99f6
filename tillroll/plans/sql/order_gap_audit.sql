SELECT
    customer_id,
    dt,
    CAST(dt - lag(dt) OVER (PARTITION BY customer_id ORDER BY dt) AS INTEGER) AS actual_gap,
    max(days_since_last_order) AS stated_gap,
    coalesce(bool_or(first_order_active = 1), false) AS claims_first
FROM (${plans/customer_orders})
GROUP BY customer_id, dt
QUALIFY actual_gap IS NOT NULL AND (stated_gap IS NULL OR stated_gap <> actual_gap OR claims_first)
