WITH visits AS (
    SELECT DISTINCT customer_id, dt FROM order_history WHERE customer_id IS NOT NULL AND dt IS NOT NULL
),
waits AS (
    SELECT dt = min(dt) OVER (PARTITION BY customer_id) AS first_wait,
           lead(dt) OVER (PARTITION BY customer_id ORDER BY dt) AS next_dt,
           CAST(coalesce(next_dt, max(dt) OVER ()) - dt AS INTEGER) AS days
    FROM visits
),
lengths AS (
    SELECT first_wait, days,
           CAST(sum(count(*)) OVER (PARTITION BY first_wait ORDER BY days DESC) AS BIGINT) AS at_risk,
           count(next_dt) AS reorders,
           count(*) - count(next_dt) AS cut_off
    FROM waits
    GROUP BY first_wait, days
)
SELECT *, product(1 - reorders / at_risk) OVER (PARTITION BY first_wait ORDER BY days) AS still_waiting
FROM lengths
