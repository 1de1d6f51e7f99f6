SELECT
    dt,
    count(*) AS summary_rows,
    CAST(sum(order_revenue_sum) AS DECIMAL(29, 4)) AS order_revenue_sum,
    CAST(sum(order_profit_sum) AS DECIMAL(29, 4)) AS order_profit_sum
FROM (${plans/weekly_summary})
GROUP BY dt
