SELECT address_id, customer_id AS top_customer
FROM order_history
GROUP BY address_id, customer_id
QUALIFY row_number() OVER (
    PARTITION BY address_id ORDER BY count(*) DESC, customer_id DESC NULLS LAST) = 1
