WITH transitions AS (
    SELECT
        customer_id,
        lag(payment_source_top) OVER weeks AS from_source,
        payment_source_top AS to_source
    FROM (${plans/weekly_summary})
    WINDOW weeks AS (PARTITION BY customer_id ORDER BY dt)
    QUALIFY row_number() OVER weeks > 1
)
SELECT
    from_source,
    to_source,
    count(*) AS transitions,
    count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_source) AS share
FROM transitions
GROUP BY from_source, to_source
