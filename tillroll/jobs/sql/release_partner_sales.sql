WITH sales AS (
    SELECT CAST(date_trunc('week', dt) AS DATE) AS week_start, order_city AS city, order_shop AS shop,
           order_source AS source, order_revenue,
           translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS account
    FROM order_history
    WHERE dt IS NOT NULL
),
by_source AS (
    SELECT *, 1 AS level, count(DISTINCT account) OVER (PARTITION BY week_start, city, shop, source) AS accounts
    FROM sales
),
by_shop AS (
    SELECT * REPLACE (2 AS level, count(DISTINCT account) OVER (PARTITION BY week_start, city, shop) AS accounts)
    FROM (SELECT * FROM by_source WHERE accounts < 5)
),
by_city AS (
    SELECT * REPLACE (3 AS level, count(DISTINCT account) OVER (PARTITION BY week_start, city) AS accounts)
    FROM (SELECT * FROM by_shop WHERE accounts < 5)
),
by_week AS (
    SELECT * REPLACE (4 AS level, count(DISTINCT account) OVER (PARTITION BY week_start) AS accounts)
    FROM (SELECT * FROM by_city WHERE accounts < 5)
)
SELECT level, week_start,
       if(level < 4, city, NULL) AS order_city,
       if(level < 3, shop, NULL) AS order_shop,
       if(level < 2, source, NULL) AS order_source,
       accounts,
       count(*) AS orders,
       CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(29, 4)) AS revenue
FROM (FROM by_source UNION ALL FROM by_shop UNION ALL FROM by_city UNION ALL FROM by_week)
WHERE accounts >= 5
GROUP BY ALL
