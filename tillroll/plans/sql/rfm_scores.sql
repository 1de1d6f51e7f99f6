WITH customers AS (
    SELECT
        customer_id,
        CAST(max(max(dt)) OVER () - max(dt) AS INTEGER) AS recency_days,
        count(*) AS orders,
        CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(29, 4)) AS revenue
    FROM (${plans/customer_orders})
    GROUP BY customer_id
)
SELECT
    *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
        AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM customers
