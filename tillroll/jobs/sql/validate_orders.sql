WITH cells AS (
    SELECT *
    FROM (SELECT * EXCLUDE (received_at) FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), unreadable AS (
    SELECT row_id, column_name
    FROM (
        SELECT row_id, COLUMNS(* EXCLUDE (
            row_id, order_id, customer_id, order_type, order_source, dt_text)) IS NULL AS '\0'
        FROM (${sources/typed_raw_orders})
    )
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    WHERE is_null
), faults AS (
    SELECT row_id, column_name, 'missing' AS fault, cell
    FROM cells
    WHERE cell IS NULL AND column_name IN ('customer_id', 'dt', 'order_type', 'order_source')
    UNION ALL
    SELECT row_id, column_name, 'unknown_status', cell
    FROM cells
    WHERE column_name = 'order_type' AND cell NOT IN ('Delivered', 'Placed', 'Returned')
    UNION ALL
    SELECT row_id, column_name, if(column_name = 'dt', 'bad_date', 'bad_number'), cell
    FROM cells
    JOIN unreadable USING (row_id, column_name)
    WHERE cell IS NOT NULL
)
SELECT *, bool_or(column_name IN ('customer_id', 'dt')) OVER (PARTITION BY row_id) AS quarantined
FROM faults
