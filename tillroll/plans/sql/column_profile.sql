WITH counts AS (
    SELECT column_name, cell, count(*) AS cells
    FROM (SELECT * EXCLUDE (row_id, received_at) FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, 0
    FROM (DESCRIBE SELECT * EXCLUDE (row_id, received_at) FROM raw_orders)
)
SELECT
    column_name,
    coalesce(max(cells) FILTER (cell IS NULL), 0) AS null_count,
    count(cell) AS distinct_count,
    CAST(max(length(cell)) AS INTEGER) AS max_length,
    last(cell ORDER BY cells, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(cells) FILTER (cell IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY column_name
