SELECT
    order_shop,
    week_start,
    count(*) AS orders,
    count(*) FILTER (abs(order_profit - (order_revenue - order_cost)) > 0.01) AS profit_faults,
    count(*) FILTER (
        discount_active NOT IN (0, 1) OR (discount_active = 0 AND discount_amount > 0)
    ) AS discount_faults,
    count(*) FILTER (
        NOT regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        OR TRY_CAST(string_split(order_date, '/') AS BIGINT[]) <> [month(dt), day(dt), year(dt)]
    ) AS date_faults
FROM (${plans/dated_orders})
GROUP BY ALL
