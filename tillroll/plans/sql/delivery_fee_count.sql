SELECT customer_id, dt AS period_start, order_count_w_delivery_fee
FROM (${plans/weekly_summary})
