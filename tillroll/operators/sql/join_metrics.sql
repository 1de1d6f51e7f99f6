WITH counted AS (
    SELECT customer_id, ${functions/week_label} AS period_start, count(*) AS orders
    FROM order_history
    GROUP BY ALL
), delivered AS (
    SELECT
        customer_id, ${functions/week_label} AS period_start,
        CAST(sum(order_revenue) AS DECIMAL(29, 4)) AS delivered_revenue
    FROM order_history
    WHERE order_type = 'Delivered'
    GROUP BY ALL
), changed AS (
    SELECT
        customer_id, ${functions/week_label} AS period_start,
        count(DISTINCT change_id) AS changes
    FROM order_changes
    GROUP BY ALL
)
SELECT *
FROM counted
JOIN delivered USING (customer_id, period_start)
JOIN changed USING (customer_id, period_start)
