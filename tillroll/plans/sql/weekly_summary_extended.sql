WITH periods AS (
    SELECT * REPLACE (payment_source AS order_source), ${functions/week_label} AS period
    FROM (${plans/customer_orders})
), counts AS (
    SELECT
        customer_id,
        period AS dt,
        count(*) FILTER (order_type = 'Delivered') AS order_count_executed,
        count(*) FILTER (order_type = 'Placed') AS order_count_placed,
        count(*) FILTER (order_type = 'Returned') AS order_count_returned
    FROM periods
    GROUP BY customer_id, period
)
SELECT * FROM (${plans/summary_of_periods}) JOIN counts USING (customer_id, dt)
