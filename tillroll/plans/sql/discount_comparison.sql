SELECT
    week_start,
    discount_active <> 0 AS discounted,
    count(*) AS orders,
    count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS order_share,
    avg(order_size) AS size_avg,
    avg(order_revenue) AS revenue_avg,
    avg(order_profit) AS profit_avg,
    CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(29, 4)) AS discount_total
FROM (${plans/dated_orders})
GROUP BY week_start, discounted
