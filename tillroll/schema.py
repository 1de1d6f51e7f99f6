"""Column names and data types shared by all order tables."""

from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)
MONEY_SUM_TYPE = DecimalType(29, 4)
MONEY_AVG_TYPE = DecimalType(23, 8)

DELIVERED = "Delivered"
PLACED = "Placed"
RETURNED = "Returned"

# Statuses that reports break down by, mapped to the labels used in column names.
STATUS_LABELS = {DELIVERED: "executed", PLACED: "placed", RETURNED: "returned"}

# The columns of a daily export, in their usual order.
EXPORT_COLUMNS = (
    "customer_id",
    "order_id",
    "order_type",
    "order_date",
    "order_city",
    "order_shop",
    "order_source",
    "order_revenue",
    "order_size",
    "order_cost",
    "order_profit",
    "order_packaging_fee",
    "discount_active",
    "discount_amount",
    "address_id",
    "payment_source",
    "days_since_last_order",
    "first_order_active",
    "dt",
)

# The delivery fee column is optional in exports but always present after loading.
ORDER_COLUMNS = (*EXPORT_COLUMNS, "order_delivery_fee")

# The summary's grouping keys and breakdown dimensions. They have no sensible default.
REQUIRED_COLUMNS = ("customer_id", "dt", "order_type", "order_source")

# Columns cast from string to decimal or integer on load.
MONEY_COLUMNS = (
    "order_revenue",
    "order_cost",
    "order_profit",
    "order_packaging_fee",
    "order_delivery_fee",
    "discount_amount",
)
INTEGER_COLUMNS = (
    "order_size",
    "discount_active",
    "address_id",
    "days_since_last_order",
    "first_order_active",
)
