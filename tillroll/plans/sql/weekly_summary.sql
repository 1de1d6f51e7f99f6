WITH periods AS (SELECT *, ${functions/week_label} AS period FROM (${plans/customer_orders}))
SELECT * FROM (${plans/summary_of_periods})
