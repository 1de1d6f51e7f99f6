-- The six money and five integer columns of an order, read from text columns of the same names.
CASE WHEN regexp_full_match(
        COLUMNS('^(order_(revenue|cost|profit|packaging_fee|delivery_fee)|discount_amount)$'),
        '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
    THEN TRY_CAST(
        COLUMNS('^(order_(revenue|cost|profit|packaging_fee|delivery_fee)|discount_amount)$')
        AS DECIMAL(19, 4))
END AS '\0',
TRY_CAST(trunc(TRY_CAST(
    regexp_extract(
        COLUMNS('^(order_size|(discount|first_order)_active|address_id|days_since_last_order)$'),
        '^[\s\v]*([+-]?([0-9]+\.?[0-9]{0,9}|\.[0-9]{1,9}))[0-9]*[\s\v]*$', 1)
    AS DECIMAL(38, 9))) AS INTEGER) AS '\0'
