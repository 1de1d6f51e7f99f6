-- The stored orders that have a date, with their week and month.
SELECT
    *,
    ${functions/week_of_day} AS week_start,
    CAST(date_trunc('month', dt) AS DATE) AS month_start
FROM order_history
WHERE dt IS NOT NULL
