-- Two more decimal places hold both medians exactly.
WITH centred AS (
    SELECT
        *, median(CAST(revenue AS DECIMAL(31, 6))) OVER (PARTITION BY customer_id) AS middle
    FROM (${plans/weekly_totals})
    QUALIFY count(*) OVER (PARTITION BY customer_id) >= 8
), scaled AS (
    SELECT *, median(abs(revenue - middle)) OVER (PARTITION BY customer_id) AS usual
    FROM centred
)
SELECT
    customer_id,
    week_start,
    revenue,
    CAST(middle AS DOUBLE) AS median_revenue,
    CAST(usual AS DOUBLE) AS spread,
    CAST(revenue - middle AS DOUBLE) / CAST(usual AS DOUBLE) AS score
FROM scaled
WHERE usual > 0 AND abs(revenue - middle) > 6 * usual
