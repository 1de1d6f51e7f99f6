"""Store typed orders and incrementally maintain their weekly summary.

Means, modes and the last address cannot be updated from a summary row alone, so the orders are
retained and a customer-week is recomputed whenever one of its orders changes. Both tables are
partitioned by week and bucketed by a hash of the customer id, so a change rewrites only the
affected cells (partition and bucket pairs).
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.columns import as_column
from tillroll.functions.dates import is_malformed_date
from tillroll.operators.joins import lookup, split_by_bloom_filter
from tillroll.operators.periods import (
    add_period_start,
    parse_business_date,
    fail_on_malformed_dates,
)
from tillroll.plans.summary import KEYS, summarise, summarise_bucketed
from tillroll.schema import REQUIRED_COLUMNS
from tillroll.sources.orders import cast_orders
from tillroll.sources.store import (
    BUCKETS_PROPERTY,
    PartitionBucket,
    Snapshot,
    Store,
    Table,
    Transaction,
)

ORDERS = Table("orders", "period_start", "customer_id")
SUMMARY = Table("summary", "dt", "customer_id")
# Tracks each order's past and current locations and applied changes. Created by the first merge.
ORDER_INDEX = Table("order_index", bucket_column="order_id", bucket_factor=16)
REJECTED_ROWS = Table("rejected_rows")
DELIVERIES = Table("deliveries")

# With two years of data, this gives about 500,000 orders per bucket in each weekly partition.
ORDERS_PER_BUCKET = 50_000_000


def with_string_order_id(orders: DataFrame) -> DataFrame:
    """Cast `order_id` to string so the store can accept exports, whose ids may be alphanumeric."""
    return orders.withColumn("order_id", F.col("order_id").cast("string"))


def to_store_schema(tables: Snapshot, orders: DataFrame) -> DataFrame:
    """Conform typed orders to the store's schema, parsing `dt` and adding `period_start`."""
    dated_orders = fail_on_malformed_dates(orders).withColumn(
        "dt", parse_business_date(orders)
    )
    df = add_period_start(dated_orders)
    if not tables.has(ORDERS):
        return df
    schema = tables.schema(ORDERS)
    if isinstance(schema["order_id"].dataType, StringType):
        df = with_string_order_id(df)
    return df.select(*map(as_column, schema.names))


def _write_summary(tables: Transaction) -> None:
    summary = summarise_bucketed(
        tables.read(ORDERS), tables.properties.get(BUCKETS_PROPERTY, 1)
    )
    tables.replace(SUMMARY, summary, gathered=True)


def create_store(
    store: Store,
    orders: DataFrame,
    *,
    with_summary: bool = True,
    buckets: int | None = None,
) -> None:
    """Write the initial orders and their summary, unless the store already has orders.

    The store takes its schema from `orders`; see `with_string_order_id`. `buckets` is the number
    of buckets per weekly partition, by default one per `ORDERS_PER_BUCKET` initial orders.
    """
    with store.transaction() as tables:
        if not tables.has(ORDERS):
            tables.properties[BUCKETS_PROPERTY] = buckets or max(
                1, ceil(orders.count() / ORDERS_PER_BUCKET)
            )
            tables.append(ORDERS, to_store_schema(tables, orders))
            if with_summary:
                _write_summary(tables)


def _order_bucket(tables: Snapshot) -> Column:
    return tables.bucket(ORDERS).cast("int").alias("order_bucket")


def upgrade_index(tables: Transaction) -> None:
    """Migrate a legacy index by replacing its `customer_id` column with `order_bucket`."""
    if tables.has(ORDER_INDEX) and "customer_id" in tables.schema(ORDER_INDEX).names:
        entries = tables.read(ORDER_INDEX).select("*", _order_bucket(tables))
        tables.replace(ORDER_INDEX, entries.drop("customer_id"))


def build_index_entries(tables: Snapshot, orders: DataFrame) -> DataFrame:
    """Build `ORDER_INDEX` rows with each order's partition and bucket, and null change columns."""
    return orders.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        "period_start",
        _order_bucket(tables),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
    )


def find_affected_cells(
    tables: Transaction, orders: DataFrame
) -> tuple[DataFrame, set[PartitionBucket]]:
    """Return the customer-week keys of `orders` and the partition buckets that contain them."""
    affected_keys = tables.scratch.keep(orders.select(*KEYS).dropna().distinct())
    return affected_keys, tables.cells(ORDERS, affected_keys)


def refresh_summary(
    tables: Transaction, affected_keys: DataFrame, cells: set[PartitionBucket]
) -> None:
    """Recompute the affected customer-weeks, and delete those with no remaining orders."""
    orders, _ = split_by_bloom_filter(tables.read(ORDERS, cells), affected_keys, KEYS)
    stale_keys = affected_keys.withColumnRenamed("period_start", "dt")
    recomputed = lookup(
        summarise_bucketed(orders), stale_keys, stale_keys.columns, "left_semi"
    )
    tables.upsert(SUMMARY, recomputed, stale_keys, tables.cells(SUMMARY, stale_keys))


def add_orders(tables: Transaction, orders: DataFrame) -> None:
    """Append typed orders and update the summary."""
    tables.append(ORDERS, to_store_schema(tables, orders))
    if tables.has(ORDER_INDEX):
        upgrade_index(tables)
        tables.append(
            ORDER_INDEX, build_index_entries(tables, tables.read_written(ORDERS))
        )
    if tables.has(SUMMARY):
        refresh_summary(
            tables, *find_affected_cells(tables, tables.read_written(ORDERS))
        )
    else:
        _write_summary(tables)


def read_summary(store: Store) -> DataFrame:
    """Read the weekly summary, or return an empty one if none has been written yet."""
    tables = store.snapshot()
    if tables.has(SUMMARY):
        return tables.read(SUMMARY)
    placeholder_columns = (F.lit("").alias(name) for name in REQUIRED_COLUMNS)
    return summarise(store.spark.range(0).select(*placeholder_columns))


def apply_delivery(store: Store, delivery_name: str, staged: DataFrame) -> bool:
    """Append a delivery of raw string orders, however late, and return whether it was new.

    Rows with a malformed `dt` are written unchanged to `REJECTED_ROWS`. The orders, summary and
    delivery name are committed atomically, so reapplying the same name is a no-op.
    """
    with store.transaction() as tables:
        if (
            tables.has(DELIVERIES)
            and tables.read(DELIVERIES).filter(F.col("name") == delivery_name).count()
        ):
            return False
        is_malformed = is_malformed_date("dt")
        tables.append(
            REJECTED_ROWS,
            staged.filter(is_malformed).withColumn("delivery", F.lit(delivery_name)),
        )
        add_orders(tables, cast_orders(staged.filter(~is_malformed)))
        tables.append(
            DELIVERIES,
            store.spark.range(0, 1, 1, 1).select(F.lit(delivery_name).alias("name")),
        )
        tables.compact(DELIVERIES)
    return True
