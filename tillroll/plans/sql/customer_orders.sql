-- The stored orders that have a customer and a date, with their week.
SELECT *, ${functions/week_of_day} AS week_start
FROM order_history
WHERE customer_id IS NOT NULL AND dt IS NOT NULL
