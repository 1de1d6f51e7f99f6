WITH weeks AS (${plans/weekly_totals}), pairs AS (
    SELECT
        this.customer_id, this.week_start, other.orders, other.revenue,
        (this.week_start - other.week_start) // 7 AS age
    FROM weeks AS this
    JOIN weeks AS other
        ON this.customer_id = other.customer_id AND other.week_start <= this.week_start
)
SELECT
    customer_id,
    week_start,
    CAST(sum(orders) FILTER (age < 4) AS BIGINT) AS orders_4w,
    CAST(sum(revenue) FILTER (age < 4) AS DECIMAL(29, 4)) AS revenue_4w,
    CAST(sum(orders) FILTER (age < 12) AS BIGINT) AS orders_12w,
    CAST(sum(revenue) FILTER (age < 12) AS DECIMAL(29, 4)) AS revenue_12w,
    CAST(count(*) FILTER (age < 12) AS INTEGER) AS active_weeks_12w,
    CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue_to_date
FROM pairs
GROUP BY ALL
