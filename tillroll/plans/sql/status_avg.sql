SELECT customer_id, dt AS period_start, COLUMNS('(executed|placed|returned)_avg$')
FROM (${plans/weekly_summary})
