WITH weeks AS (${plans/shop_weekly_summary})
SELECT
    this.order_shop,
    this.week_start,
    this.revenue,
    previous.revenue AS previous_revenue,
    year_ago.revenue AS year_ago_revenue,
    CASE WHEN previous.revenue > 0 THEN (this.revenue - previous.revenue) / previous.revenue END
        AS week_growth,
    CASE WHEN year_ago.revenue > 0 THEN (this.revenue - year_ago.revenue) / year_ago.revenue END
        AS year_growth
FROM weeks AS this
LEFT JOIN weeks AS previous
    ON previous.order_shop IS NOT DISTINCT FROM this.order_shop
    AND previous.week_start = this.week_start - 7
LEFT JOIN weeks AS year_ago
    ON year_ago.order_shop IS NOT DISTINCT FROM this.order_shop
    AND year_ago.week_start = this.week_start - 364
