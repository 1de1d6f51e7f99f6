WITH periods AS (SELECT *, strftime(dt, '%Y%m01') AS period FROM (${plans/customer_orders}))
SELECT * FROM (${plans/summary_of_periods})
