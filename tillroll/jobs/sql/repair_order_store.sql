WITH counted AS (
    SELECT column_name, spelling, count(*) AS n
    FROM (
        UNPIVOT order_history
        ON customer_id, order_type, order_city, order_shop, order_source, payment_source
        INTO NAME column_name VALUE spelling
    )
    WHERE trim(spelling, ' ') <> ''
    GROUP BY ALL
),
spellings AS (
    SELECT column_name, spelling, first_value(spelling) OVER (
        PARTITION BY column_name, nfc_normalize(lower(trim(spelling, ' '))) ORDER BY n DESC, spelling DESC
    ) AS usual
    FROM counted
),
unified AS (
    SELECT * REPLACE (
        (SELECT usual FROM spellings WHERE column_name = 'customer_id' AND spelling = customer_id) AS customer_id,
        (SELECT usual FROM spellings WHERE column_name = 'order_type' AND spelling = order_type) AS order_type,
        (SELECT usual FROM spellings WHERE column_name = 'order_city' AND spelling = order_city) AS order_city,
        (SELECT usual FROM spellings WHERE column_name = 'order_shop' AND spelling = order_shop) AS order_shop,
        (SELECT usual FROM spellings WHERE column_name = 'order_source' AND spelling = order_source) AS order_source,
        (SELECT usual FROM spellings WHERE column_name = 'payment_source' AND spelling = payment_source)
            AS payment_source
    )
    FROM order_history
),
cities AS (
    SELECT order_shop AS shop, order_city AS city
    FROM unified
    WHERE order_city IS NOT NULL
    GROUP BY order_shop, order_city
    QUALIFY row_number() OVER (PARTITION BY order_shop ORDER BY count(*) DESC, order_city DESC) = 1
)
SELECT unified.* REPLACE (
    coalesce(order_city, city) AS order_city,
    coalesce(order_revenue, TRY_CAST(order_cost + order_profit AS DECIMAL(19, 4))) AS order_revenue,
    coalesce(order_cost, TRY_CAST(order_revenue - order_profit AS DECIMAL(19, 4))) AS order_cost,
    coalesce(order_profit, TRY_CAST(order_revenue - order_cost AS DECIMAL(19, 4))) AS order_profit,
    coalesce(dt, CASE
        WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND order_date NOT LIKE '%0000'
        THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE)
    END) AS dt
)
FROM unified LEFT JOIN cities ON order_shop = shop
