-- The staged export with its numbers and its day typed.
SELECT
    row_id, order_id, customer_id, order_type, order_source, dt AS dt_text,
    ${functions/day_of_text} AS dt,
    ${functions/typed_numbers}
FROM (SELECT *, '0' AS order_delivery_fee FROM raw_orders)
