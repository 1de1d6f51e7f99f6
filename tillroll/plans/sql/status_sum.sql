SELECT customer_id, dt AS period_start, COLUMNS('(executed|placed|returned)_sum$')
FROM (${plans/weekly_summary})
