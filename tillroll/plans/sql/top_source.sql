SELECT customer_id, dt AS period_start, payment_source_top
FROM (${plans/weekly_summary})
