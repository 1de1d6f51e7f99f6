WITH expected AS (
    SELECT
        file_id,
        names,
        ['customer_id', 'dt', 'order_source', 'order_type'] AS required,
        [
            'address_id', 'days_since_last_order', 'discount_active', 'discount_amount',
            'first_order_active', 'order_city', 'order_cost', 'order_date', 'order_delivery_fee',
            'order_id', 'order_packaging_fee', 'order_profit', 'order_revenue', 'order_shop',
            'order_size', 'payment_source'
        ] AS optional
    FROM (${sources/file_lines})
)
SELECT
    file_id,
    CAST(len(names) AS INTEGER) AS column_count,
    list_filter(required, lambda name: NOT list_contains(names, name)) AS missing_required,
    list_filter(optional, lambda name: NOT list_contains(names, name)) AS missing_optional,
    list_sort(list_distinct(
        list_filter(names, lambda name: NOT list_contains(required || optional, name)))) AS extra,
    list_has_all(names, required) AS loadable
FROM expected
