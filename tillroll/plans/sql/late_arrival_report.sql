WITH arrivals AS (
    SELECT
        customer_id,
        CAST(timezone('UTC', received_at) AS DATE) AS received_day,
        ${functions/day_of_text} AS day,
        CAST(date_trunc('week', day) AS DATE) AS week_start
    FROM raw_orders
)
SELECT
    received_day,
    count(*) AS row_count,
    CAST(max(received_day - day) AS INTEGER) AS max_delay,
    count(*) FILTER (week_start + 6 < received_day) AS late_rows,
    count(DISTINCT (customer_id, week_start))
        FILTER (week_start + 6 < received_day AND customer_id IS NOT NULL) AS reopened_weeks
FROM arrivals
WHERE day IS NOT NULL
GROUP BY received_day
