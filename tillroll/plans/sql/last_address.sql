SELECT customer_id, dt AS period_start, last_address
FROM (${plans/weekly_summary})
