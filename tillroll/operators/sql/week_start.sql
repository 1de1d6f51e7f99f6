SELECT
    row_id,
    dt,
    strftime(date_trunc('week', day), '%Y%m%d') AS period_start,
    dt IS NOT NULL AND day IS NULL AS malformed
FROM (SELECT row_id, dt, ${functions/day_of_text} AS day FROM raw_orders)
