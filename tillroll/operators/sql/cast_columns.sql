SELECT
    row_id,
    TRY_CAST(trunc(TRY_CAST(
        regexp_extract(
            order_id, '^[\s\v]*([+-]?([0-9]+\.?[0-9]{0,9}|\.[0-9]{1,9}))[0-9]*[\s\v]*$', 1)
        AS DECIMAL(38, 9))) AS BIGINT) AS order_id,
    order_revenue, order_cost, order_profit, order_packaging_fee, order_delivery_fee,
    discount_amount, order_size, discount_active, address_id, days_since_last_order,
    first_order_active
FROM (${sources/typed_raw_orders})
