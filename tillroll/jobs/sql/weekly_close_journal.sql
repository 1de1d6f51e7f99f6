WITH feed AS (
    SELECT *, CAST(date_trunc('week', make_timestamp(epoch_us(received_at))) AS DATE) AS received_week
    FROM order_changes
),
closes AS (
    SELECT received_week AS posting_week, row_number() OVER (ORDER BY received_week) AS close
    FROM feed
    GROUP BY received_week
),
winners AS (
    SELECT close, feed.*
    FROM closes JOIN feed ON received_week <= posting_week
    QUALIFY row_number() OVER (PARTITION BY close, order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
stores AS (
    SELECT *
    FROM (SELECT * FROM order_history, (SELECT close FROM closes UNION SELECT 0))
    ANTI JOIN winners USING (close, order_id)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE op <> 'delete'
)
SELECT posting_week, order_id, order_shop,
       CAST(date_trunc('week', dt) AS DATE) AS sales_week,
       CAST(sum(sign) AS BIGINT) AS orders,
       CAST(sum(sign * coalesce(order_revenue, 0)) AS DECIMAL(29, 4)) AS revenue,
       CAST(sum(sign * coalesce(order_profit, 0)) AS DECIMAL(29, 4)) AS profit
FROM stores, (VALUES (0, 1), (1, -1)) AS sides(age, sign), closes
WHERE closes.close = stores.close + age AND order_type = 'Delivered'
GROUP BY ALL
HAVING sum(sign) <> 0 OR revenue <> 0 OR profit <> 0
