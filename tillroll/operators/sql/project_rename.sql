SELECT order_id, customer_id, ${functions/week_label} AS dt
FROM order_history
