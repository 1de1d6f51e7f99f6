WITH weeks AS (
    SELECT customer_id, week_start, min(week_start) OVER (PARTITION BY customer_id) AS first_week
    FROM (${plans/weekly_totals})
), calendar AS (
    SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE)
        AS week_start
    FROM weeks
), paired AS (
    SELECT
        coalesce(this.week_start, before.week_start + 7) AS week_start,
        this.customer_id IS NOT NULL AS is_active,
        before.customer_id IS NOT NULL AS was_active,
        this.week_start = this.first_week AS is_new
    FROM weeks AS this
    FULL JOIN weeks AS before
        ON this.customer_id = before.customer_id AND this.week_start = before.week_start + 7
)
SELECT
    week_start,
    count(*) FILTER (is_active) AS active,
    count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (is_active AND was_active) AS retained,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS reactivated,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM calendar
LEFT JOIN paired USING (week_start)
GROUP BY week_start
