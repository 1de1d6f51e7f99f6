WITH weeks AS (${plans/weekly_totals}), marked AS (
    SELECT
        *,
        lag(week_start) OVER (PARTITION BY customer_id ORDER BY week_start)
            IS DISTINCT FROM week_start - 7 AS opens
    FROM weeks
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY week_start) AS streak
    FROM marked
)
SELECT
    customer_id,
    min(week_start) AS first_week,
    max(week_start) AS last_week,
    CAST(count(*) AS INTEGER) AS weeks,
    CAST(sum(orders) AS BIGINT) AS orders,
    CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue,
    max(week_start) = (SELECT max(week_start) FROM weeks) AS ongoing
FROM numbered
GROUP BY customer_id, streak
