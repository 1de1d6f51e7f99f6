WITH steps AS (
    SELECT DISTINCT
        order_id, change_id, changed_at, op = 'delete' AS deleted,
        CASE WHEN op <> 'delete' THEN order_type END AS status
    FROM order_changes
), starts AS (
    SELECT *
    FROM steps
    WINDOW feed AS (PARTITION BY order_id ORDER BY changed_at, change_id)
    QUALIFY lag(deleted) OVER feed IS DISTINCT FROM deleted
        OR lag(status) OVER feed IS DISTINCT FROM status
)
SELECT
    order_id,
    change_id,
    status AS order_type,
    deleted,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS valid_to
FROM starts
