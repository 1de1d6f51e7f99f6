WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY week_start)
            - row_number() OVER (PARTITION BY customer_id, last_address ORDER BY week_start) AS stay
    FROM (${plans/weekly_totals})
    WHERE last_address IS NOT NULL
)
SELECT
    customer_id,
    min(week_start) AS valid_from,
    lead(min(week_start)) OVER (PARTITION BY customer_id ORDER BY min(week_start)) AS valid_to,
    last_address AS address_id,
    CAST(count(*) AS INTEGER) AS weeks_seen
FROM numbered
GROUP BY customer_id, last_address, stay
