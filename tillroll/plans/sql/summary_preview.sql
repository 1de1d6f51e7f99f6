SELECT * FROM (${plans/weekly_summary})
ORDER BY customer_id, dt
LIMIT 20
