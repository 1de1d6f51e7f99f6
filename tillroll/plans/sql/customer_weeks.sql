SELECT DISTINCT customer_id, ${functions/week_label} AS period_start
FROM (${plans/customer_orders})
