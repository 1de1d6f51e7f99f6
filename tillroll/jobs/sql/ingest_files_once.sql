WITH deliveries AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) > 1
            AS superseded
    FROM order_files
)
SELECT
    file_id,
    file_name,
    CASE
        WHEN superseded THEN 'superseded'
        WHEN row_number() OVER (PARTITION BY superseded, content ORDER BY landed_at, file_id) > 1
            THEN 'duplicate'
        ELSE 'loaded'
    END AS status,
    len(lines) AS data_lines
FROM deliveries
JOIN (${sources/file_lines}) USING (file_id)
