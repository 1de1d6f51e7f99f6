"""Streaming customer-week totals from the CDC feed, handling updates, reassignments and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import week_label
from tillroll.functions.measures import count_status, sum_money, row_count
from tillroll.plans.changes import is_delete, latest_change
from tillroll.plans.series import filter_customer_orders
from tillroll.schema import STATUS_LABELS
from tillroll.sources.store import Store, Table, Transaction
from tillroll.streaming.sink import STREAM_BUCKETS, start_store_sink

CURRENT_ORDERS = Table("current_orders", "week", "customer_id")
WEEKLY_TOTALS = Table("weekly_totals", "week", "customer_id")

_TRACKED_COLUMNS = ("customer_id", "dt", "order_type", "order_revenue", "order_profit")


def _update_totals(tables: Transaction, batch: DataFrame) -> None:
    changed_orders = tables.scratch.keep(batch)
    affected_buckets = tables.cells(
        CURRENT_ORDERS, changed_orders.select(F.inline("places"))
    )
    active_orders = filter_customer_orders(
        changed_orders.select("order_id", "latest.*").filter(~is_delete())
    )
    current_orders = active_orders.select(
        "order_id", *_TRACKED_COLUMNS, "week_start", week_label("dt").alias("week")
    )
    tables.upsert(
        CURRENT_ORDERS,
        current_orders,
        changed_orders.select("order_id"),
        affected_buckets,
    )

    totals = (
        tables.read_written(CURRENT_ORDERS)
        .groupBy("customer_id", "week_start", "week")
        .agg(
            row_count().alias("orders"),
            *(count_status(status).alias(status.lower()) for status in STATUS_LABELS),
            sum_money("order_revenue").alias("revenue"),
            sum_money("order_profit").alias("profit"),
        )
    )
    tables.replace(WEEKLY_TOTALS, totals, affected_buckets)


def track_weekly_totals(
    store: Store,
    changes: DataFrame,
    *,
    interval: str | None = None,
    buckets: int = STREAM_BUCKETS
) -> StreamingQuery:
    """Maintain `WEEKLY_TOTALS` from each order's latest change, regardless of arrival order.

    Spark's state store holds each order's latest change and every customer-week it has belonged to,
    which identifies where its old values must be retracted. Weekly partitions are hashed into
    `buckets` buckets by customer ID, and a batch reads and rewrites only the affected buckets.
    """
    order_states = changes.groupBy("order_id").agg(
        latest_change("op", *_TRACKED_COLUMNS).alias("latest"),
        F.collect_set(F.struct(week_label("dt").alias("week"), "customer_id")).alias(
            "places"
        ),
    )
    return start_store_sink(
        order_states,
        store,
        _update_totals,
        output_mode="update",
        interval=interval,
        buckets=buckets,
    )


def read_weekly_totals(store: Store) -> DataFrame:
    """Read order counts by status, revenue and profit per customer-week with a current order."""
    return store.read(WEEKLY_TOTALS).drop("week")
