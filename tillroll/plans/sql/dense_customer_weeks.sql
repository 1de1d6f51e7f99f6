WITH weeks AS (${plans/weekly_totals}), grid AS (
    SELECT
        customer_id,
        CAST(unnest(generate_series(
            min(week_start), (SELECT max(week_start) FROM weeks), INTERVAL 7 DAY)) AS DATE
        ) AS week_start
    FROM weeks
    GROUP BY customer_id
)
SELECT
    grid.customer_id,
    grid.week_start,
    CASE WHEN weeks.week_start = grid.week_start THEN orders ELSE 0 END AS orders,
    CASE WHEN weeks.week_start = grid.week_start THEN revenue ELSE 0 END AS revenue,
    CAST((grid.week_start - weeks.week_start) // 7 AS INTEGER) AS weeks_since_order,
    last_address
FROM grid
ASOF JOIN weeks ON grid.customer_id = weeks.customer_id AND grid.week_start >= weeks.week_start
