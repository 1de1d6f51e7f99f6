WITH weeks AS (
    SELECT *, min(week_start) OVER (PARTITION BY customer_id) AS cohort_week
    FROM (${plans/weekly_totals})
), grid AS (
    SELECT
        cohort_week,
        count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, ((SELECT max(week_start) FROM weeks) - cohort_week) // 7)) AS age
    FROM weeks
    GROUP BY cohort_week
)
SELECT
    grid.cohort_week,
    CAST(age AS INTEGER) AS age_weeks,
    cohort_size,
    count(customer_id) AS active_customers,
    count(customer_id) / cohort_size AS retention,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(29, 4)) AS revenue
FROM grid
LEFT JOIN weeks
    ON weeks.cohort_week = grid.cohort_week
    AND weeks.week_start = grid.cohort_week + CAST(7 * age AS INTEGER)
GROUP BY grid.cohort_week, age, cohort_size
