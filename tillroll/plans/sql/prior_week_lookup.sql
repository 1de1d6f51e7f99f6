SELECT
    order_id, placed.customer_id, dt,
    weeks.week_start AS prior_week, weeks.orders AS prior_orders, weeks.revenue AS prior_revenue
FROM (SELECT *, ${functions/week_of_day} AS week_start FROM order_history) AS placed
ASOF LEFT JOIN (${plans/weekly_totals}) AS weeks
    ON placed.customer_id = weeks.customer_id AND placed.week_start > weeks.week_start
