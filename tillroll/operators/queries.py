"""Named queries that apply the table operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import is_malformed_date
from tillroll.functions.measures import row_count
from tillroll.operators import aggregate, conform, joins, modes
from tillroll.operators.periods import add_period_start
from tillroll.schema import (
    DELIVERED,
    INTEGER_COLUMNS,
    MONEY,
    MONEY_COLUMNS,
    STATUS_LABELS,
)
from tillroll.sources import tables

_CUSTOMER_WEEK_KEYS = ["customer_id", "period_start"]
_STATUSES = list(STATUS_LABELS)


def _read_orders_with_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_period_start(tables.order_history(spark, data_dir))


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing amount and label columns to the legacy orders, with default values."""
    amount_columns = ["order_delivery_fee", "discount_amount", "ORDER_REVENUE"]
    with_amounts = conform.add_missing_columns(
        tables.legacy_orders(spark, data_dir), amount_columns, 0, MONEY
    )
    return conform.add_missing_columns(
        with_amounts, ["order_shop", "order_source"], "unknown", "string"
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged export's numeric columns from strings to their target types."""
    typed = conform.cast_columns(
        tables.raw_orders(spark, data_dir), ["order_id"], "bigint", 0
    )
    typed = conform.cast_columns(typed, MONEY_COLUMNS, MONEY, 0)
    typed = conform.cast_columns(typed, INTEGER_COLUMNS, "int", 0)
    return typed.select("row_id", "order_id", *MONEY_COLUMNS, *INTEGER_COLUMNS)


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the order history: 0 for numbers, 'unknown' for channel and payment source."""
    numbers_filled = conform.fill_nulls(tables.order_history(spark, data_dir), 0)
    return conform.fill_nulls(
        numbers_filled, "unknown", ["order_source", "payment_source"]
    )


def rename_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename legacy order columns for a consumer, filling missing and null numbers with 0."""
    mapping = {
        "order_revenue": "revenue",
        "order_delivery_fee": "delivery_fee",
        "order_size": "item_count",
    }
    return conform.rename_and_fill(
        tables.legacy_orders(spark, data_dir), mapping, 0, MONEY
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's id and summary keys, renaming the week column to `dt`."""
    projected = _read_orders_with_week(spark, data_dir).select(
        "order_id", *_CUSTOMER_WEEK_KEYS
    )
    return conform.rename_columns(projected, {"period_start": "dt"})


def week_start(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Add the week start to each staged row and flag malformed dates, or fail on them if `strict`."""
    with_week = add_period_start(tables.raw_orders(spark, data_dir), strict=strict)
    return with_week.select(
        "row_id", "dt", "period_start", is_malformed_date("dt").alias("malformed")
    )


def join_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order counts, delivered revenue and change counts on customer and week."""
    orders = _read_orders_with_week(spark, data_dir)
    delivered = orders.filter(F.col("order_type") == DELIVERED)
    changes = add_period_start(tables.order_changes(spark, data_dir))
    metrics = [
        orders.groupBy(*_CUSTOMER_WEEK_KEYS).agg(row_count().alias("orders")),
        aggregate.group_sum(
            delivered, _CUSTOMER_WEEK_KEYS, {"order_revenue": "delivered_revenue"}
        ),
        changes.groupBy(*_CUSTOMER_WEEK_KEYS).agg(
            F.count_distinct("change_id").alias("changes")
        ),
    ]
    return joins.join_metrics(metrics, _CUSTOMER_WEEK_KEYS)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue, cost, profit and items per city and shop."""
    orders = tables.order_history(spark, data_dir)
    amount_sums = aggregate.sum_measures(
        ["order_revenue", "order_cost", "order_profit"], MONEY
    )
    item_sums = aggregate.sum_measures(["order_size"])
    return orders.groupBy("order_city", "order_shop").agg(*amount_sums, *item_sums)


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average basket size, revenue and discount per channel and week."""
    columns = ["order_size", "order_revenue", "discount_amount"]
    orders = _read_orders_with_week(spark, data_dir)
    return aggregate.group_avg(orders, ["order_source", "period_start"], columns, MONEY)


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customer for each address."""
    orders = tables.order_history(spark, data_dir)
    return modes.group_mode(orders, ["address_id"], "customer_id", "top_customer")


def pivot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer and week, pivoted on the known statuses."""
    orders = _read_orders_with_week(spark, data_dir)
    return aggregate.pivot_count(orders, _CUSTOMER_WEEK_KEYS, "order_type", _STATUSES)


def pivot_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value per shop and week, pivoted on the known statuses."""
    orders = _read_orders_with_week(spark, data_dir)
    keys = ["order_shop", "period_start"]
    return aggregate.pivot_avg(orders, keys, "order_type", "order_revenue", _STATUSES)


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum items per city and week, pivoted on the known statuses."""
    orders = _read_orders_with_week(spark, data_dir)
    keys = ["order_city", "period_start"]
    return aggregate.pivot_sum(orders, keys, "order_type", "order_size", _STATUSES)


def pivot_discovered_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer and week, pivoted on every status in the data, including null."""
    return aggregate.pivot_count(
        _read_orders_with_week(spark, data_dir), _CUSTOMER_WEEK_KEYS, "order_type"
    )
