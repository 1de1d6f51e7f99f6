WITH sides AS (
    SELECT *, false AS after FROM order_history
    UNION ALL BY NAME
    SELECT *, true AS after FROM (${jobs/merge_order_changes})
), figures AS (
    SELECT
        customer_id,
        ${functions/week_of_day} AS week_start,
        count(*) FILTER (NOT after) AS orders_before,
        count(*) FILTER (after) AS orders_after,
        CAST(coalesce(sum(order_revenue) FILTER (NOT after), 0) AS DECIMAL(29, 4))
            AS revenue_before,
        CAST(coalesce(sum(order_revenue) FILTER (after), 0) AS DECIMAL(29, 4)) AS revenue_after,
        CAST(coalesce(sum(order_profit) FILTER (NOT after), 0) AS DECIMAL(29, 4)) AS profit_before,
        CAST(coalesce(sum(order_profit) FILTER (after), 0) AS DECIMAL(29, 4)) AS profit_after
    FROM sides
    WHERE customer_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    week_start,
    CASE WHEN orders_before = 0 THEN 'added' WHEN orders_after = 0 THEN 'removed' ELSE 'changed' END
        AS change_kind,
    * EXCLUDE (customer_id, week_start)
FROM figures
WHERE orders_before <> orders_after OR revenue_before <> revenue_after
    OR profit_before <> profit_after
