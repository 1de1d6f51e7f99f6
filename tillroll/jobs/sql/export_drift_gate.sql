WITH staged AS (
    SELECT CAST(date_trunc('week', received_at) AS DATE) AS week_start,
           order_type, order_shop, order_source, payment_source, ${functions/typed_numbers}
    FROM (SELECT *, '0' AS order_delivery_fee FROM raw_orders)
),
sides AS (
    SELECT week_start, order_type, order_shop, order_source, payment_source, order_revenue, order_size
    FROM staged
    UNION ALL
    SELECT NULL, order_type, order_shop, order_source, payment_source, order_revenue, order_size
    FROM order_history
    WHERE dt BETWEEN DATE '2024-07-25' AND DATE '2024-10-16'
),
texts AS (
    SELECT week_start, column_name, value
    FROM sides
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_type, order_shop, order_source, payment_source))
),
numbers AS (
    SELECT week_start, 'order_revenue' AS column_name, order_revenue AS value FROM sides
    UNION ALL
    SELECT week_start, 'order_size', order_size FROM sides
),
reaches AS (
    SELECT column_name, value,
           count(*) OVER (PARTITION BY column_name ORDER BY value) AS reach,
           count(*) OVER (PARTITION BY column_name) AS total
    FROM numbers
    WHERE week_start IS NULL AND value IS NOT NULL
),
cuts AS (
    SELECT DISTINCT column_name, min(value) AS cut
    FROM reaches JOIN range(1, 10) AS tenths(k) ON 10 * reach >= k * total
    GROUP BY column_name, k
),
known AS (
    SELECT DISTINCT column_name, value FROM texts WHERE week_start IS NULL AND value IS NOT NULL
),
binned AS (
    SELECT week_start, texts.column_name,
           CASE WHEN texts.value IS NULL THEN 'null' ELSE coalesce('=' || known.value, 'other') END AS bin
    FROM texts LEFT JOIN known ON known.column_name = texts.column_name AND known.value = texts.value
    UNION ALL
    SELECT week_start, column_name,
           CASE WHEN value IS NULL THEN 'null' ELSE coalesce('<=' || (
               SELECT min(cut) FROM cuts WHERE cuts.column_name = numbers.column_name AND value <= cut
           ), 'other') END
    FROM numbers
),
counts AS (SELECT week_start, column_name, bin, count(*) AS n FROM binned GROUP BY ALL),
bins AS (
    SELECT column_name, '=' || value AS bin FROM known
    UNION SELECT column_name, '<=' || cut FROM cuts
    UNION SELECT column_name, unnest(['null', 'other']) FROM counts
),
shares AS (
    SELECT weeks.week_start, bins.column_name,
           (coalesce(mine.n, 0) + 0.5) / sum(coalesce(mine.n, 0) + 0.5) OVER delivery AS p,
           (coalesce(base.n, 0) + 0.5) / sum(coalesce(base.n, 0) + 0.5) OVER delivery AS q
    FROM (SELECT DISTINCT week_start FROM staged) AS weeks
    CROSS JOIN bins
    LEFT JOIN counts AS mine
        ON (mine.week_start, mine.column_name, mine.bin) = (weeks.week_start, bins.column_name, bins.bin)
    LEFT JOIN (SELECT * FROM counts WHERE week_start IS NULL) AS base
        ON base.column_name = bins.column_name AND base.bin = bins.bin
    WINDOW delivery AS (PARTITION BY weeks.week_start, bins.column_name)
)
SELECT week_start, column_name, sum((p - q) * ln(p / q)) AS drift,
       max(sum((p - q) * ln(p / q))) OVER (PARTITION BY week_start) > 0.25 AS held
FROM shares
GROUP BY week_start, column_name
