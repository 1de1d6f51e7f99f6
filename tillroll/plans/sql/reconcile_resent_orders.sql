WITH latest AS (
    SELECT
        CAST(typed.order_id AS BIGINT) AS number, row_id,
        typed.customer_id, typed.order_type, typed.order_revenue
    FROM (${sources/typed_raw_orders}) AS typed
    JOIN raw_orders USING (row_id)
    WHERE regexp_full_match(typed.order_id, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT
    number AS order_id,
    row_id,
    count(stored.order_id) AS stored_rows,
    CASE
        WHEN count(stored.order_id) = 0 THEN 'new'
        WHEN bool_or(
            stored.customer_id IS NOT DISTINCT FROM latest.customer_id
            AND stored.order_type IS NOT DISTINCT FROM latest.order_type
            AND stored.order_revenue IS NOT DISTINCT FROM latest.order_revenue) THEN 'same'
        ELSE 'changed'
    END AS verdict
FROM latest
LEFT JOIN order_history AS stored ON stored.order_id = number
GROUP BY number, row_id
