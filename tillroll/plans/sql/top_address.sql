SELECT customer_id, dt AS period_start, top_address
FROM (${plans/weekly_summary})
