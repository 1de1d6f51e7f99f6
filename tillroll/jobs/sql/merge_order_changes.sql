SELECT *
FROM order_history AS stored
WHERE NOT EXISTS (SELECT 1 FROM order_changes WHERE order_changes.order_id = stored.order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at, received_at)
FROM (${plans/winning_changes})
WHERE op <> 'delete'
