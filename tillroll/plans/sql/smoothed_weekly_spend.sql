WITH weeks AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY customer_id) AS is_first
    FROM (${plans/weekly_totals})
)
SELECT
    this.customer_id,
    this.week_start,
    this.revenue,
    sum(
        CAST(other.revenue AS DOUBLE) * CASE WHEN other.is_first THEN 1 ELSE 0.3 END
        * pow(0.7, (this.week_start - other.week_start) // 7)
    ) AS spend_level
FROM weeks AS this
JOIN weeks AS other ON this.customer_id = other.customer_id AND other.week_start <= this.week_start
GROUP BY ALL
