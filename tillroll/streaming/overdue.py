"""Alerts for orders that stay open too long after they were placed.

An order is placed at its earliest change to the status Placed. It is closed by the first delete
or change to another status at or after that time. The age of an open order is measured against the
maximum event time (`changed_at`) of the whole feed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import more_than_hours_after, to_utc_date, week_label
from tillroll.operators.joins import lookup
from tillroll.plans.changes import is_delete
from tillroll.schema import PLACED
from tillroll.sources.store import Store, Table, Transaction
from tillroll.streaming.sink import STREAM_BUCKETS, start_store_sink
from tillroll.streaming.state import with_key_state

ALERTS = Table("alerts", "week", "order_id")
# Open orders that are not overdue yet. They are rechecked whenever event time advances.
PENDING_ORDERS = Table("waiting_orders", "week", "order_id")
# Keep all closures: a late change can move `placed_at` back, so that an earlier closure applies.
ORDER_CLOSURES = Table("closings", "week", "order_id")

_MAX_EVENT_TIME_PROPERTY = "clock"


def _join_placed_with_closures(states: DataFrame, closures: DataFrame) -> DataFrame:
    placed_orders = states.select("order_id", "state.placed_at").dropna()
    first_closures = (
        lookup(closures, placed_orders, ["order_id"], "inner")
        .filter(F.col("changed_at") >= F.col("placed_at"))
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("closed_at"))
    )
    return placed_orders.join(first_closures, "order_id", "left")


def _update_alerts(tables: Transaction, batch: DataFrame, limit_hours: int) -> None:
    batch = tables.scratch.keep(batch)
    states = batch.filter(F.col("state").isNotNull())
    batch_max_time = batch.agg(F.max(F.unix_micros("changed_at"))).first()[0]
    event_times = [
        time
        for time in (batch_max_time, tables.properties.get(_MAX_EVENT_TIME_PROPERTY))
        if time is not None
    ]
    max_event_time = tables.properties[_MAX_EVENT_TIME_PROPERTY] = max(
        event_times, default=None
    )
    open_until = F.coalesce(
        "closed_at", F.timestamp_micros(F.lit(max_event_time).cast("bigint"))
    )
    is_overdue = more_than_hours_after(open_until, "placed_at", limit_hours)

    tables.append(
        ORDER_CLOSURES, batch.filter("closes").select("order_id", "changed_at", "week")
    )
    affected_buckets = tables.cells(
        ORDER_CLOSURES, states.withColumn("week", F.explode("state.weeks"))
    )
    orders = _join_placed_with_closures(
        states, tables.read(ORDER_CLOSURES, affected_buckets)
    )
    orders = orders.withColumn("week", week_label(to_utc_date("placed_at")))
    if tables.has(PENDING_ORDERS):
        newly_overdue = (
            tables.read(PENDING_ORDERS)
            .filter(is_overdue)
            .join(states, "order_id", "left_anti")
        )
        orders = orders.unionByName(newly_overdue)
    orders = tables.scratch.keep(orders)

    affected_buckets |= tables.cells(ORDER_CLOSURES, orders)
    pending_orders = orders.filter(F.col("closed_at").isNull() & ~is_overdue)
    tables.upsert(
        ALERTS, orders.filter(is_overdue), orders.select("order_id"), affected_buckets
    )
    tables.upsert(
        PENDING_ORDERS, pending_orders, orders.select("order_id"), affected_buckets
    )


def alert_on_overdue_orders(
    store: Store,
    changes: DataFrame,
    *,
    limit_hours: int = 48,
    interval: str | None = None,
    buckets: int = STREAM_BUCKETS,
) -> StreamingQuery:
    """Maintain one row in `ALERTS` per order that is or was open for more than `limit_hours`.

    Changes may arrive out of order, so a late one can create, update or retract an alert. Spark's
    state store holds each order's placement time and the weeks of its changes. Weekly partitions are
    hashed into `buckets` buckets by order ID. A batch rewrites only the buckets of its own orders
    and of pending orders that become overdue.
    """
    events = changes.select(
        "order_id",
        "changed_at",
        week_label(to_utc_date("changed_at")).alias("week"),
        (~is_delete() & (F.col("order_type") == PLACED)).alias("places"),
        (is_delete() | (F.col("order_type") != PLACED)).alias("closes"),
    )
    events_with_state = with_key_state(
        events,
        ["order_id"],
        F.min(F.when(F.col("places"), F.col("changed_at"))).alias("placed_at"),
        F.collect_set("week").alias("weeks"),
    )
    apply_batch = partial(_update_alerts, limit_hours=limit_hours)
    return start_store_sink(
        events_with_state,
        store,
        apply_batch,
        output_mode="update",
        interval=interval,
        buckets=buckets,
    )


def read_alerts(store: Store) -> DataFrame:
    """Read overdue orders with `placed_at` and `closed_at`, which is null for open orders."""
    return store.read(ALERTS).drop("week")
