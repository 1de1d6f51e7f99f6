WITH baselines AS (
    SELECT customer_id, sum(order_revenue) AS baseline
    FROM order_history
    WHERE dt BETWEEN DATE '2024-07-25' AND DATE '2024-10-16'
    GROUP BY customer_id
),
trials AS (
    SELECT dt, offered, measure,
           CAST(coalesce(baseline, 0) AS DOUBLE) AS x,
           CAST(coalesce(
               CASE measure WHEN 'revenue' THEN revenue WHEN 'profit' THEN profit ELSE discount END, 0
           ) AS DOUBLE) AS y
    FROM discount_trials
    LEFT JOIN baselines USING (customer_id),
    (VALUES ('revenue'), ('profit'), ('discount')) AS measures(measure)
    WHERE dt IS NOT NULL AND offered IN (0, 1)
),
adjusted AS (
    SELECT *, y - x * CASE WHEN min(x) OVER pooled = max(x) OVER pooled THEN 0
                           ELSE covar_pop(x, y) OVER pooled / var_pop(x) OVER pooled END AS z
    FROM trials
    WINDOW pooled AS (PARTITION BY dt, measure)
)
SELECT dt, measure,
       count(*) FILTER (offered = 1) AS offered_rows,
       count(*) FILTER (offered = 0) AS control_rows,
       avg(y) FILTER (offered = 1) - avg(y) FILTER (offered = 0) AS lift,
       sqrt(var_samp(y) FILTER (offered = 1) / offered_rows
            + var_samp(y) FILTER (offered = 0) / control_rows) AS lift_error,
       avg(z) FILTER (offered = 1) - avg(z) FILTER (offered = 0) AS adjusted_lift,
       sqrt(var_samp(z) FILTER (offered = 1) / offered_rows
            + var_samp(z) FILTER (offered = 0) / control_rows) AS adjusted_error,
       abs(offered_rows - control_rows) <= 3 * sqrt(count(*)) AS balanced
FROM adjusted
GROUP BY dt, measure
