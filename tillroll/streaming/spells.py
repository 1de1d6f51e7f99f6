"""Customer activity sessions: runs of order dates without a long inactivity gap.

Spark's session windows need a watermark, which drops late rows. This job accepts arbitrarily late
data: each batch is merged with the stored sessions that end recently enough to be affected, and can
extend a session or merge two.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import format_date, month_start
from tillroll.functions.measures import sum_money, row_count
from tillroll.plans.series import filter_customer_orders
from tillroll.sources.store import Store, Table, Transaction
from tillroll.streaming.sink import STREAM_BUCKETS, start_store_sink

# Partitioned by the month of the last order date, so that old sessions are pruned from reads.
ACTIVITY_SESSIONS = Table("spells", "month", "customer_id")

MAX_GAP_DAYS = 28

# Sessions whose last order date is before this date, in epoch days, have ended.
_ENDED_BEFORE_PROPERTY = "ended_before"


def merge_activity_sessions(
    partial_sessions: DataFrame, max_pause_days: int
) -> DataFrame:
    """Merge each customer's partial sessions that overlap or are at most `max_pause_days` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_dt", "last_dt")
    max_previous_end = F.max("last_dt").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions.withColumn(
        "opens", F.datediff("first_dt", max_previous_end) > max_pause_days
    )
    return (
        flagged_df.withColumn("spell", F.count_if("opens").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("orders").alias("orders"),
            sum_money("revenue").alias("revenue"),
        )
        .drop("spell")
    )


def _update_activity_sessions(
    tables: Transaction, batch: DataFrame, max_pause_days: int
) -> None:
    # Pre-aggregate to one row per customer and day to bound the size of each window partition.
    daily_totals = tables.scratch.keep(
        filter_customer_orders(batch)
        .groupBy(
            "customer_id", F.col("dt").alias("first_dt"), F.col("dt").alias("last_dt")
        )
        .agg(row_count().alias("orders"), sum_money("order_revenue").alias("revenue"))
    )
    batch_cutoff = daily_totals.agg(
        F.unix_date(F.max("last_dt")) - max_pause_days
    ).first()[0]
    if batch_cutoff is not None:
        previous_cutoff = tables.properties.get(_ENDED_BEFORE_PROPERTY, batch_cutoff)
        tables.properties[_ENDED_BEFORE_PROPERTY] = max(previous_cutoff, batch_cutoff)

    lookback_df = daily_totals.withColumn(
        "month", format_date(month_start(F.col("first_dt") - max_pause_days))
    )
    min_month_by_bucket = {
        bucket: month
        for month, bucket in sorted(tables.cells(ACTIVITY_SESSIONS, lookback_df))[::-1]
    }
    months = tables.partitions(ACTIVITY_SESSIONS)
    affected_buckets = {
        (m, bucket)
        for bucket, min_month in min_month_by_bucket.items()
        for m in months
        if m >= min_month
    }
    partial_sessions = (
        daily_totals.unionByName(
            tables.read(ACTIVITY_SESSIONS, affected_buckets).drop("month")
        )
        if affected_buckets
        else daily_totals
    )
    sessions = merge_activity_sessions(partial_sessions, max_pause_days)
    tables.replace(
        ACTIVITY_SESSIONS,
        sessions.withColumn("month", format_date(month_start("last_dt"))),
        affected_buckets,
    )


def track_spells(
    store: Store,
    orders: DataFrame,
    *,
    max_pause_days: int = MAX_GAP_DAYS,
    interval: str | None = None,
    buckets: int = STREAM_BUCKETS,
) -> StreamingQuery:
    """Maintain `ACTIVITY_SESSIONS` from a stream of typed orders, which may arrive out of order.

    Monthly partitions are hashed into `buckets` buckets by customer ID, and a batch rewrites only
    its customers' buckets.
    """
    projected_orders = orders.select("customer_id", "dt", "order_revenue")
    apply_batch = partial(_update_activity_sessions, max_pause_days=max_pause_days)
    return start_store_sink(
        projected_orders, store, apply_batch, interval=interval, buckets=buckets
    )


def read_activity_sessions(store: Store) -> DataFrame:
    """Read each session's dates, orders and revenue; `ended` means the maximum gap was exceeded."""
    snapshot = store.snapshot()
    has_ended = F.unix_date("last_dt") < F.lit(
        snapshot.properties.get(_ENDED_BEFORE_PROPERTY)
    )
    return snapshot.read(ACTIVITY_SESSIONS).drop("month").withColumn("ended", has_ended)
