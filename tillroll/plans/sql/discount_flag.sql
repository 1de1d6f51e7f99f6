SELECT customer_id, dt AS period_start, discount_active
FROM (${plans/weekly_summary})
